"""Test the load queries against a pure-Python reference implementation."""

import json
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest

from tests import by_hand
from tests.by_hand import REJECTION_REASONS, select_fields, run_time
from tests.datasets import make_raw_arrow_table
from tests.support import assert_same_rows, read_table, run_sql, utc
from upkeep.queries.definitions import get_query_sql
from upkeep.schemas import FAULTS, RAW_TABLES, REPAIRS, SEVERITIES, TELEMETRY, VEHICLES
from upkeep.sources.tables import corrected_table, landing_table

DATASET_KINDS = ["sample", "odd", "empty"]


class ExpectedResults:
    """Expected load query results for a dataset. Each public method is named after its query."""

    def __init__(self, dataset: Path):
        self._stored = {table: read_table(dataset, table.name) for table in RAW_TABLES}
        self._marks = {
            row["table_name"]: row for row in read_table(dataset, "load_watermarks")
        }
        self._dataset = dataset
        self._scans = {}
        self._loads = {}
        for table in RAW_TABLES:
            scan = by_hand.scan(table, read_table(dataset, landing_table(table)))
            watermark = self._marks.get(table.name, {}).get("last_loaded_at")
            self._scans[table] = scan
            self._loads[table] = by_hand.incremental_load(
                table, self._stored[table], scan, watermark
            )

    def scan_vehicles(self):
        return self._scans[VEHICLES]

    def scan_faults(self):
        return self._scans[FAULTS]

    def scan_repairs(self):
        return self._scans[REPAIRS]

    def scan_telemetry(self):
        return self._scans[TELEMETRY]

    def incremental_vehicles(self):
        return self._loads[VEHICLES].rows

    def incremental_faults(self):
        return self._loads[FAULTS].rows

    def incremental_repairs(self):
        return self._loads[REPAIRS].rows

    def incremental_telemetry(self):
        return self._loads[TELEMETRY].rows

    def load_outcomes(self):
        for table, load in self._loads.items():
            for record in load.decided:
                yield {
                    "source_table": table.name,
                    "delivered_on": record["delivered_on"],
                    "record_id": record[table.key],
                    "event_time": record.get(table.event_time),
                    "outcome": record["outcome"],
                }

    def incremental_load(self):
        for table, load in self._loads.items():
            for delivery_date, watermark in load.marks.items():
                outcome_counts = Counter(
                    r["outcome"]
                    for r in load.decided
                    if r["delivered_on"] == delivery_date
                )
                yield {
                    "table_name": table.name,
                    "delivered_on": delivery_date,
                    "rows_read": outcome_counts.total(),
                    "rows_inserted": outcome_counts["inserted"],
                    "rows_late": outcome_counts["late"],
                    "rows_known": outcome_counts["known id"],
                    "rows_rejected": sum(
                        outcome_counts[reason] for reason in REJECTION_REASONS
                    ),
                    "mark_after": watermark,
                }

    def watermark_status(self):
        watermarks = dict(self._marks)
        for summary in self.incremental_load():
            watermarks[summary["table_name"]] = {
                "table_name": summary["table_name"],
                "last_loaded_at": summary["mark_after"],
                "rows_loaded": summary["rows_inserted"],
                "updated_at": run_time(summary["delivered_on"]),
            }
        return watermarks.values()

    def incremental_stream(self):
        watermarks = {
            row["table_name"]: row["last_loaded_at"] for row in self.watermark_status()
        }
        for table, load in self._loads.items():
            yield {
                "table_name": table.name,
                "row_count": len(load.rows),
                "rows_added": len(load.rows) - len(self._stored[table]),
                "dead_letters": sum(
                    record["outcome"] in REJECTION_REASONS for record in load.decided
                ),
                "last_loaded_at": watermarks.get(table.name, utc("2000-01-01")),
            }

    def incremental_restart(self):
        for state in self.incremental_stream():
            if state.pop("table_name") == FAULTS.name:
                yield {"row_count": None, "distinct_ids": state["row_count"], **state}

    def dead_letter_replay(self):
        for table, load in self._loads.items():
            dead_letters = [
                record
                for record in load.decided
                if record["outcome"] in REJECTION_REASONS
            ]
            corrections = by_hand.scan(
                table, read_table(self._dataset, corrected_table(table))
            )
            rows, closed_by_id = load.rows, {}
            for delivery_date in sorted(
                {record["delivered_on"] for record in corrections}
            ):
                open_ids = {dead_letter[table.key] for dead_letter in dead_letters} - {
                    None,
                    *closed_by_id,
                }
                batch = [r for r in corrections if r["delivered_on"] == delivery_date]
                batch = [record for record in batch if record[table.key] in open_ids]
                replay = by_hand.incremental_load(
                    table, rows, batch, None, can_be_late=False
                )
                rows, status_by_outcome = replay.rows, {
                    "inserted": "replayed",
                    "known id": "superseded",
                }
                for record in (
                    r for r in replay.decided if r["outcome"] in status_by_outcome
                ):
                    closed_by_id[record[table.key]] = status_by_outcome[
                        record["outcome"]
                    ], run_time(delivery_date)
            stored_by_id = {
                row[table.key]: row for row in rows if row[table.key] in closed_by_id
            }
            for dead_letter in dead_letters:
                status, closed_at = closed_by_id.get(
                    dead_letter[table.key], ("open", None)
                )
                row = stored_by_id.get(dead_letter[table.key], {})
                yield {
                    "source_table": table.name,
                    "delivered_on": dead_letter["delivered_on"],
                    "record_id": dead_letter[table.key],
                    "reason": dead_letter["outcome"],
                    "status": status,
                    "closed_at": closed_at,
                    "vehicle_id": row.get("vehicle_id"),
                    "event_time": row.get(table.event_time),
                    "table_rows": len(rows),
                }

    def vehicle_history(self):
        tracked_columns = (
            "vin",
            "model",
            "manufactured_date",
            "battery_capacity_kwh",
            "fleet_id",
        )
        records = list(self._stored[VEHICLES])
        for delivery_date in self._loads[VEHICLES].marks:
            batch = [
                r
                for r in self._scans[VEHICLES]
                if r["delivered_on"] == delivery_date and r["vin"]
            ]
            records += by_hand.deduplicate_by_id(VEHICLES, batch, latest=True).values()
        versions = defaultdict(list)
        for record in records:
            history = versions[record["vehicle_id"]]
            state = {name: record[name] for name in tracked_columns}
            if not history or history[-1][0] != state:
                history.append((state, record.get("delivered_on")))
        for vehicle_id, history in versions.items():
            for version_no, (state, valid_from) in enumerate(history, 1):
                valid_to = history[version_no][1] if version_no < len(history) else None
                validity = {
                    "valid_from": valid_from,
                    "valid_to": valid_to,
                    "is_current": valid_to is None,
                }
                yield {
                    "vehicle_id": vehicle_id,
                    "version_no": version_no,
                    **state,
                    **validity,
                }

    def publish_recovery(self):
        initial_rows = self._stored[FAULTS]
        final_rows = self.incremental_faults()
        for stage, rows in {
            "first": initial_rows,
            "failed": initial_rows,
            "retried": final_rows,
        }.items():
            yield {
                "stage": stage,
                "row_count": len(rows),
                "distinct_ids": len({row["fault_id"] for row in rows}),
                "resolved_faults": sum(row["resolved"] is True for row in rows),
                **{
                    f"latest_{name}": max(
                        filter(None, (row[name] for row in rows)), default=None
                    )
                    for name in ("occurred_at", "loaded_at")
                },
            }

    def full_load(self):
        for table, scan in self._scans.items():
            loaded_count = len(by_hand.full_load(table, scan))
            yield {
                "table_name": table.name,
                "rows_read": len(scan),
                "rows_loaded": loaded_count,
                "rows_rejected": len(scan) - loaded_count,
                "row_count": loaded_count or len(self._stored[table]),
            }

    def repeated_ids(self):
        for table, scan in self._scans.items():
            records_by_id = defaultdict(list)
            for record in scan:
                if record["is_readable"] and record[table.key] is not None:
                    records_by_id[record[table.key]].append(record)
            for key, group in records_by_id.items():
                if len(group) > 1:
                    yield {
                        "source_table": table.name,
                        "record_id": key,
                        "records": len(group),
                        "deliveries": len({record["delivered_on"] for record in group}),
                        "versions": len(
                            {tuple(select_fields(table, r).values()) for r in group}
                        ),
                    }

    def enforce_constraints(self):
        for table, scan in self._scans.items():
            rows = self._stored[table] + [
                record for record in scan if record["is_readable"]
            ]
            violation_counts = {}
            for column in filter(None, (table.key, table.alternate_key)):
                value_counts = Counter(row[column] for row in rows)
                violation_counts[column, "not_null"] = value_counts.pop(None, 0)
                violation_counts[column, "unique"] = sum(
                    count for count in value_counts.values() if count > 1
                )
            write_accepted = not any(violation_counts.values())
            for (column, rule), violations in violation_counts.items():
                yield {
                    "table_name": table.name,
                    "column_name": column,
                    "rule": rule,
                    "violations": violations,
                    "write_accepted": write_accepted,
                    "row_count": len(rows if write_accepted else self._stored[table]),
                }

    def late_telemetry_backfill(self):
        stored_ids = {row["telemetry_id"] for row in self.incremental_telemetry()}
        first_by_id = by_hand.deduplicate_by_id(
            TELEMETRY, self._scans[TELEMETRY], latest=False
        )
        for key in first_by_id.keys() - stored_ids:
            yield {
                **select_fields(TELEMETRY, first_by_id[key]),
                "delivered_on": first_by_id[key]["delivered_on"],
            }

    def fault_status_upsert(self):
        valid_records = [
            record for record in self._scans[FAULTS] if record["severity"] in SEVERITIES
        ]
        latest_by_id = by_hand.deduplicate_by_id(FAULTS, valid_records, latest=True)
        for row in self._stored[FAULTS]:
            status = latest_by_id.pop(row["fault_id"], row)["resolved"]
            if status in (None, row["resolved"]):
                yield {**select_fields(FAULTS, row), "merge_action": "unchanged"}
            else:
                yield {
                    **select_fields(FAULTS, row),
                    "resolved": status,
                    "merge_action": "updated",
                }
        for record in latest_by_id.values():
            yield {**select_fields(FAULTS, record), "merge_action": "inserted"}

    def failure_rates_merge(self):
        rows = self._after_increments("etl_failure_rates")
        return [
            r
            for r in rows
            if None not in (r["vehicle_id"], r["component"], r["period_month"])
        ]

    def vehicle_health_merge(self):
        rows = self._after_increments("etl_vehicle_health")
        return [
            row for row in rows if None not in (row["vehicle_id"], row["period_month"])
        ]

    def daily_refresh(self):
        columns = ("table_name", "row_count", "failed_checks", "violations")
        for name in ("raw_table_status", "etl_marts_refresh"):
            for row in self._after_increments(name):
                yield {column: row.get(column) for column in columns}

    def full_rebuild(self):
        tables = {
            t.name: make_raw_arrow_table(t, by_hand.full_load(t, self._scans[t]))
            for t in RAW_TABLES
        }
        for name in (
            "_raw_sizes",
            "etl_marts_refresh",
            "_mart_sizes",
            "_forecast_size",
        ):
            for row in run_sql(tables, get_query_sql(name)):
                yield {
                    key: row.get(key)
                    for key in ("table_name", "row_count", "failed_rules")
                }
        for name in ("raw_checks", "model_tests", "contract_suites"):
            report = run_sql(tables, get_query_sql(name))
            failed_count = sum(not rule["passed"] for rule in report)
            yield {
                "table_name": name,
                "row_count": len(report),
                "failed_rules": failed_count,
            }

    def _after_increments(self, query_name: str) -> list[dict]:
        tables = {
            table.name: make_raw_arrow_table(table, load.rows)
            for table, load in self._loads.items()
        }
        return run_sql(tables, get_query_sql(query_name))


get_expected_results = cache(ExpectedResults)


@pytest.mark.parametrize("kind", DATASET_KINDS)
@pytest.mark.parametrize(
    "name", [name for name in vars(ExpectedResults) if not name.startswith("_")]
)
def test_query_matches_reference_implementation(result_of, datasets, name, kind):
    expected = getattr(get_expected_results(datasets[kind]), name)()
    assert_same_rows(result_of(name, kind), list(expected))


@pytest.mark.parametrize("kind", DATASET_KINDS)
@pytest.mark.parametrize("name", ["dead_letters"])
def test_rejected_records_are_dead_lettered_with_original_payload(
    result_of, datasets, name, kind
):
    dead_letters = result_of(name, kind)
    raw_records = [
        (dead_letter["source_table"], dead_letter.pop("record_data"))
        for dead_letter in dead_letters
    ]
    expected = [
        {
            **{key: row[key] for key in ("source_table", "delivered_on", "record_id")},
            "reason": row["outcome"],
            "failed_at": run_time(row["delivered_on"]),
        }
        for row in get_expected_results(datasets[kind]).load_outcomes()
        if row["outcome"] in REJECTION_REASONS
    ]
    assert_same_rows(dead_letters, expected)

    for table in RAW_TABLES:
        landing_rows = read_table(datasets[kind], landing_table(table))
        for text in (text for source, text in raw_records if source == table.name):
            if table.is_json:
                payloads = [record["payload"] for record in landing_rows]
                single_line_payloads = [
                    payload.replace("\n", " ") for payload in filter(None, payloads)
                ]
                assert text in single_line_payloads or json.loads(text) in payloads
            else:
                non_empty_fields = [
                    {name: r[name] for name in table.fields if r[name]}
                    for r in landing_rows
                ]
                assert json.loads(text) in non_empty_fields
