"""Pure-Python reference implementation of the loaders, used to verify the Spark jobs."""

import json
import re
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tests.support import utc
from upkeep.schemas import RawTable

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_TIME_OF_DAY = r"([01][0-9]|2[0-3])(:[0-9]{2}){2}(\.[0-9]{1,6})?"
_TIMESTAMP = re.compile(
    _DATE.pattern + "[T ]" + _TIME_OF_DAY + "(Z|[+-][0-9]{2}:[0-5][0-9])?"
)

REJECTION_REASONS = (
    "unreadable",
    "invalid severity value",
    "missing id",
    "repeated id",
    "invalid vin",
)


def parse(text: str | None, data_type: str):
    """Parse a raw field as ``data_type``, raising ValueError if it is malformed."""
    if data_type == "string" or text is None:
        return text or None
    text = text.strip(" ")
    if not text:
        return None
    if data_type == "boolean" and text.lower() in ("true", "1", "false", "0"):
        return text.lower() in ("true", "1")
    if data_type == "date" and _DATE.fullmatch(text):
        return date.fromisoformat(text)
    if data_type == "timestamp" and _TIMESTAMP.fullmatch(text):
        timestamp = datetime.fromisoformat(text)
        return timestamp.astimezone(timezone.utc) if timestamp.tzinfo else utc(text)
    if data_type.startswith(("int", "decimal")) and _NUMBER.fullmatch(text):
        precision, scale = (
            (10, 0) if data_type == "int" else map(int, re.findall(r"\d+", data_type))
        )
        try:
            value = Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        except InvalidOperation:
            raise ValueError(text) from None
        if data_type == "int" and -(2**31) <= value < 2**31:
            return int(value)
        if data_type != "int" and abs(value) < 10 ** (precision - scale):
            return value
    raise ValueError(text)


def scan(table: RawTable, landing_records: list[dict]) -> list[dict]:
    """Parse landing records into typed records with ``delivered_on`` and ``is_readable``."""
    parsed_records = []
    for record in landing_records:
        raw_values = _parse_payload(record["payload"]) if table.is_json else record
        row = dict.fromkeys(table.fields)
        is_readable = raw_values is not None
        for name, data_type in table.fields.items():
            try:
                row[name] = parse((raw_values or {}).get(name), data_type)
            except ValueError:
                is_readable = False
        parsed_records.append(
            {**row, "delivered_on": record["delivered_on"], "is_readable": is_readable}
        )
    return parsed_records


def select_fields(table: RawTable, record: dict) -> dict:
    return {name: record[name] for name in table.fields}


def sort_records(table: RawTable, records: list[dict]) -> list[dict]:
    return sorted(
        records, key=lambda r: [(r[name] is None, r[name]) for name in table.fields]
    )


def deduplicate_by_id(
    table: RawTable, records: list[dict], latest: bool
) -> dict[str, dict]:
    """Keep the latest or earliest delivered readable record per id, breaking ties by sort order."""
    sorted_records = sorted(
        sort_records(table, records), key=lambda r: r["delivered_on"], reverse=latest
    )
    records_by_id: dict[str, dict] = {}
    for record in sorted_records:
        if record["is_readable"] and record[table.key] is not None:
            records_by_id.setdefault(record[table.key], record)
    return records_by_id


def full_load(table: RawTable, records: list[dict]) -> list[dict]:
    """Return the expected table rows after a full load."""
    vin_column = table.alternate_key
    deduplicated = deduplicate_by_id(
        table, [r for r in records if not vin_column or r[vin_column]], latest=True
    )
    if vin_column:
        deduplicated = {
            deduplicated[key][vin_column]: deduplicated[key]
            for key in sorted(deduplicated, reverse=True)
        }
    return [select_fields(table, record) for record in deduplicated.values()]


@dataclass
class LoadResult:
    """Table rows, per-record outcomes and daily watermarks after an incremental load."""

    rows: list[dict]
    decided: list[dict] = field(default_factory=list)
    marks: dict[date, datetime] = field(default_factory=dict)


def run_time(delivered_on: date) -> datetime:
    return utc(f"{delivered_on}T06:00:00")


def incremental_load(
    table: RawTable,
    existing_rows: list[dict],
    records: list[dict],
    watermark: datetime | None,
    can_be_late: bool = True,
) -> LoadResult:
    result = LoadResult(list(existing_rows))
    watermark = watermark or utc("2000-01-01")
    for delivery_date in sorted({record["delivered_on"] for record in records}):
        batch = sort_records(
            table, [r for r in records if r["delivered_on"] == delivery_date]
        )
        existing_keys = {row[table.key] for row in result.rows}
        vins = {row.get("vin") for row in result.rows} | {None}
        seen_keys = set()
        for record in batch:
            key = record[table.key]
            event_time = record.get(table.event_time)
            if not record["is_readable"]:
                outcome = "unreadable"
            elif (
                can_be_late
                and table.event_time
                and (event_time is None or event_time <= watermark)
            ):
                outcome = "late"
            elif any(
                record[name] not in allowed for name, allowed in table.accepted.items()
            ):
                outcome = "invalid severity value"
            elif key is None:
                outcome = "missing id"
            elif key in existing_keys:
                outcome = "known id"
            elif key in seen_keys:
                outcome = "repeated id"
            else:
                seen_keys.add(key)
                outcome = (
                    "invalid vin"
                    if "vin" in record and record["vin"] in vins
                    else "inserted"
                )
            if outcome == "inserted":
                vins.add(record.get("vin"))
                result.rows.append(
                    {
                        **select_fields(table, record),
                        "loaded_at": run_time(delivery_date),
                    }
                )
            result.decided.append({**record, "outcome": outcome})
        event_times = [r.get(table.event_time) for r in batch if r["is_readable"]]
        watermark = (
            max([watermark, *filter(None, event_times)])
            if table.event_time
            else run_time(delivery_date)
        )
        result.marks[delivery_date] = watermark
    return result


def _parse_payload(payload: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload or "",
            parse_float=str,
            parse_int=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return {k: json.dumps(v) if isinstance(v, bool) else v for k, v in parsed.items()}
