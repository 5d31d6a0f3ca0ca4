"""Builders for the edge-case and empty test datasets.

All values, including the corrupted text, are synthetic.
"""

import json
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import day, make_raw_row, utc
from upkeep.schemas import (
    FAULTS,
    RAW_TABLES,
    REPAIRS,
    ROOT_CAUSES,
    SEVERITIES,
    TELEMETRY,
    VEHICLES,
    RawTable,
)
from upkeep.sources.tables import corrected_table, landing_table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_WATERMARK_FIELDS = {
    "table_name": "string",
    "last_loaded_at": "timestamp",
    "rows_loaded": "int",
    "updated_at": "timestamp",
}
_EDGE_TIMES = (
    "2024-01-01T00:00:00",
    "2024-06-30T00:00:00",
    "2024-06-30T00:00:00.000001",
    "2023-02-28T23:59:59.999999",
    "2023-03-01T00:00:00",
    "2023-11-05T03:45:00",
    "2023-11-05T04:45:00",
    "2024-03-10T02:30:00",
    "2021-09-15T12:00:00",
)
_TEXTS = (
    "plain",
    "",
    " padded ",
    'a "quote", a comma',
    "back\\slash",
    "two\nlines",
    "点検 🔧",
    "#1",
)
_RARER_COMPONENTS = ("charge_inlet", "drive_inverter", "Charge_Inlet", "é", "")
_COMPONENTS = ("traction_battery",) * 3 + _RARER_COMPONENTS
_VEHICLE_IDS = (
    ("V0",) * 6 + tuple(f"V{n}" for n in range(1, 9)) + ("v1", "V1 ", "ghost", "")
)
_UNPARSEABLE_VALUES = (
    "12,5",
    "48 km",
    "pending",
    "2025-02-30",
    "2025-02-30T10:00:00",
    "1e30",
    "2025",
)


def arrow_schema(fields: dict[str, str]) -> pa.Schema:
    def to_arrow_type(data_type: str) -> pa.DataType:
        if data_type.startswith("decimal"):
            return pa.decimal128(*map(int, data_type[len("decimal(") : -1].split(",")))
        return _ARROW_TYPES[data_type]

    return pa.schema(
        [(name, to_arrow_type(data_type)) for name, data_type in fields.items()]
    )


def make_raw_arrow_table(table: RawTable, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, arrow_schema({**table.fields, "loaded_at": "timestamp"})
    )


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write all tables of a dataset as Parquet. Those missing from ``tables`` are written empty."""
    schemas = {"load_watermarks": _WATERMARK_FIELDS}
    for table in RAW_TABLES:
        string_fields = dict.fromkeys(
            ["payload"] if table.is_json else table.fields, "string"
        )
        schemas[table.name] = {**table.fields, "loaded_at": "timestamp"}
        for get_table_name in (landing_table, corrected_table):
            schemas[get_table_name(table)] = {**string_fields, "delivered_on": "date"}
    for name, fields in schemas.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), arrow_schema(fields))
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return output_dir


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality data so that ties, duplicates and boundary values are common."""
    rng = random.Random(seed)
    tables = {
        "load_watermarks": [
            {"table_name": FAULTS.name, "last_loaded_at": utc("2024-06-30T00:00:00")},
            {
                "table_name": TELEMETRY.name,
                "last_loaded_at": utc("2024-01-01T00:00:00"),
            },
            {
                "table_name": "retired/table",
                "last_loaded_at": utc("2020-01-01"),
                "rows_loaded": 3,
            },
        ]
    }
    for table, row_count in (
        (VEHICLES, 9),
        (FAULTS, 700),
        (REPAIRS, 500),
        (TELEMETRY, 700),
    ):
        existing_rows = [
            _generate_edge_case_row(rng, table, row_number)
            for row_number in range(row_count)
        ]
        if table is VEHICLES:
            for row_number, row in enumerate(existing_rows):
                row.update(vehicle_id=f"V{row_number}", vin=f"N{row_number}")
        tables[table.name] = existing_rows
        tables[landing_table(table)] = _generate_edge_case_deliveries(
            rng, table, row_count
        )
    for table in RAW_TABLES:
        tables[corrected_table(table)] = _generate_edge_case_deliveries(
            rng, table, len(tables[table.name])
        )
    return tables


def _generate_edge_case_row(
    rng: random.Random, table: RawTable, row_number: int, start_date="2023-01-01"
) -> dict:
    choose = rng.choice
    span_days = 600 if start_date < "2024" else 45
    timestamp = utc(start_date) + timedelta(hours=12 * rng.randrange(2 * span_days))
    timestamp = utc(choose(_EDGE_TIMES)) if rng.random() < 0.15 else timestamp
    choices = {
        "vehicle_id": _VEHICLE_IDS,
        "fault_id": (
            "F000001",
            f"F{rng.randrange(760):06d}",
            f"F{rng.randrange(760):06d}",
        ),
        "vin": [f"N{n}" for n in range(7, 22)],
        "model": ("Alpha", "ALPHA", "Beta"),
        "manufactured_date": (
            "2020-02-29",
            "2022-03-01",
            "2024-02-29",
            "2025-06-30",
            "2021-07-15",
        ),
        "fleet_id": ("north", "north", "south"),
        "component": _COMPONENTS + (("only_repaired",) if table is REPAIRS else ()),
        "severity": SEVERITIES * 3 + ("HIGH", "low "),
        "root_cause": ROOT_CAUSES + ("other",),
        "repair_end": [
            timestamp + timedelta(hours=hours)
            for hours in (-1, 0, 12, 12, 24, 720, 2400)
        ],
        "mttr_hours": (
            "1.00",
            "1.01",
            "1.01",
            "2.50",
            "0",
            "-3",
            "0.01",
            "1000.01",
            "999999.99",
        ),
        "battery_soh_pct": (
            "80.00",
            "79.99",
            "80.01",
            "0",
            "100",
            "100.01",
            "-0.01",
            "93.35",
        ),
        "string": _TEXTS,
        "timestamp": (timestamp,),
        "boolean": (True, False),
        "int": (0, -1, 7, 2_147_483_647),
        "decimal": ("0", "0.1", "-20.1", "80.1", "127.5", "-0.2", "9999.9"),
    }
    base_types = {
        name: data_type.partition("(")[0] for name, data_type in table.fields.items()
    }
    sampled_values = {
        name: (
            None
            if rng.random() < 0.06
            else choose(choices.get(name) or choices[data_type])
        )
        for name, data_type in {**base_types, "loaded_at": "timestamp"}.items()
        if name != table.key
    }
    return make_raw_row(table, row_number, sampled_values)


def _generate_edge_case_deliveries(
    rng: random.Random, table: RawTable, existing_count: int
) -> list[dict]:
    landing_records = []
    start_dates = {
        "2025-02-10": "2025-01-01",
        "2025-02-11": "2024-06-01",
        "2025-04-01": "2025-02-01",
    }
    for delivered_on, start_date in start_dates.items():
        for _ in range(18 if table is VEHICLES else 70):
            row = _generate_edge_case_row(
                rng,
                table,
                rng.randrange(existing_count - 15, existing_count + 60),
                start_date,
            )
            if table is VEHICLES:
                row["vehicle_id"] = f"V{rng.randrange(6, 24)}"
            raw_values = {
                name: _format_value(rng, row[name], data_type)
                for name, data_type in table.fields.items()
            }
            if rng.random() < 0.05:
                raw_values[table.key] = rng.choice((None, ""))
            record = (
                {"payload": _format_payload(rng, raw_values)}
                if table.is_json
                else raw_values
            )
            landing_records += [
                {**record, "delivered_on": day(delivered_on)}
            ] * rng.choice((1, 1, 1, 3))
    return landing_records


def _format_value(rng: random.Random, value, data_type: str) -> str | None:
    if data_type == "string":
        return value
    if value is None:
        return rng.choice((None, "", "  "))
    if rng.random() < 0.015:
        return rng.choice(_UNPARSEABLE_VALUES)
    if data_type == "timestamp":
        offset_iso = value.astimezone(
            timezone(timedelta(hours=5, minutes=30))
        ).isoformat()
        naive_iso = value.replace(tzinfo=None).isoformat()
        variants = (naive_iso, f"{naive_iso}Z", naive_iso.replace("T", " "), offset_iso)
    elif data_type == "boolean":
        variants = (str(value), str(value).upper(), str(int(value)))
    elif data_type == "date":
        variants = (str(value),)
    else:
        variants = (str(value), f"{value:.3f}", f"{value * 10}e-1")
    return rng.choice(("{}", "{}", " {} ")).format(rng.choice(variants))


def _format_payload(rng: random.Random, raw_values: dict) -> str | None:
    payload = json.dumps(
        {**raw_values, "extra": {"note": [1.5, "x"]}}, ensure_ascii=rng.random() < 0.5
    )
    if rng.random() < 0.85:
        return payload
    pretty = json.dumps(raw_values, indent=1)
    invalid_payloads = (
        None,
        "",
        "null",
        "[]",
        f"[{payload}]",
        payload[:40],
        pretty[:40],
        f"{payload} x",
        "{}",
    )
    return rng.choice((pretty, f" {payload} ", *invalid_payloads))
