"""Schemas of the four raw tables and the loader's control tables, plus domain constants."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Valid fault severities, and those that count as severe.
SEVERITIES = ("critical", "high", "medium", "low")
SEVERE = ("critical", "high")

# Accepted root causes in repair logs.
ROOT_CAUSES = (
    "manufacturing_defect",
    "wear_and_tear",
    "software_bug",
    "user_error",
    "environmental",
    "unknown",
)

# A battery whose state of health (SOH) is under this percentage is degraded.
DEGRADED_SOH_PCT = 80


@dataclass(frozen=True, eq=False)
class RawTable:
    """Definition of a raw table and its source file feed.

    Attributes:
        name: The table's name in a warehouse.
        feed: The landing subdirectory that receives the table's dated deliveries.
        loose_file: The file name used when the feed arrives as a single file, overwritten in place.
        fields: The SQL type of each source column. The first column is the primary key.
        event_time: The column tracked by the high-water mark; None for a registry table.
        alternate_key: A second key column that must be non-null and unique.
        accepted: The values allowed by an incremental load, per column.
        required: The columns that a CSV header must contain for the file to be loaded.
    """

    name: str
    feed: str
    loose_file: str
    fields: Mapping[str, str]
    event_time: str | None = None
    alternate_key: str | None = None
    accepted: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.fields))

    @property
    def is_json(self) -> bool:
        """Whether the feed is JSON rather than CSV."""
        return self.loose_file.endswith(".json")

    @property
    def schema(self) -> str:
        """The source schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )

    @property
    def stored_schema(self) -> str:
        """The source schema plus the ``loaded_at`` audit column, as a DDL string."""
        return f"{self.schema}, loaded_at timestamp"


VEHICLES = RawTable(
    name="raw_vehicles",
    feed="vehicles",
    loose_file="vehicles.csv",
    fields={
        "vehicle_id": "string",
        "vin": "string",
        "model": "string",
        "manufactured_date": "date",
        "battery_capacity_kwh": "int",
        "odometer_km": "int",
        "fleet_id": "string",
    },
    alternate_key="vin",
    required=("vehicle_id", "vin", "manufactured_date"),
)

FAULTS = RawTable(
    name="raw_fault_codes",
    feed="fault_codes",
    loose_file="fault_codes.csv",
    fields={
        "fault_id": "string",
        "vehicle_id": "string",
        "fault_code": "string",
        "component": "string",
        "description": "string",
        "severity": "string",
        "occurred_at": "timestamp",
        "odometer_at_fault_km": "int",
        "resolved": "boolean",
    },
    event_time="occurred_at",
    accepted={"severity": SEVERITIES},
    required=("fault_id", "severity", "occurred_at", "resolved"),
)

REPAIRS = RawTable(
    name="raw_repair_logs",
    feed="repair_logs",
    loose_file="repair_logs.json",
    fields={
        "repair_id": "string",
        "fault_id": "string",
        "vehicle_id": "string",
        "component": "string",
        "severity": "string",
        "repair_start": "timestamp",
        "repair_end": "timestamp",
        "mttr_hours": "decimal(8,2)",
        "technician_id": "string",
        "service_center": "string",
        "parts_replaced": "boolean",
        "parts_cost_usd": "decimal(10,2)",
        "labor_hours": "decimal(6,2)",
        "labor_cost_usd": "decimal(10,2)",
        "root_cause": "string",
        "warranty_claim": "boolean",
    },
    event_time="repair_start",
)

TELEMETRY = RawTable(
    name="raw_telemetry",
    feed="telemetry",
    loose_file="vehicle_telemetry.csv",
    fields={
        "telemetry_id": "string",
        "vehicle_id": "string",
        "recorded_at": "timestamp",
        "battery_soh_pct": "decimal(5,2)",
        "battery_temp_c": "decimal(5,1)",
        "motor_temp_c": "decimal(5,1)",
        "odometer_km": "int",
        "charge_cycles": "int",
        "avg_regen_efficiency_pct": "decimal(5,1)",
        "ota_version": "string",
        "ota_update_pending": "boolean",
        "hvac_hours": "decimal(8,1)",
    },
    event_time="recorded_at",
    required=("telemetry_id", "recorded_at", "ota_update_pending"),
)

RAW_TABLES = (VEHICLES, FAULTS, REPAIRS, TELEMETRY)

WATERMARKS = "load_watermarks"
LOAD_LOG = "load_log"
SKIPPED = "skipped_records"
DEAD_LETTERS = "dead_letters"
QUARANTINE = "quarantined_records"
CLOSED_DEAD_LETTERS = "closed_letters"
REFUSED_CORRECTIONS = "refused_corrections"

_WATERMARK_SCHEMA = "table_name string, last_loaded_at timestamp, rows_loaded bigint, updated_at timestamp"
_SKIPPED_RECORD_SCHEMA = "source_table string, delivered_on date, record_id string, event_time timestamp, reason string"
_DEAD_LETTER_SCHEMA = f"letter_id string, {_SKIPPED_RECORD_SCHEMA}, failed_at timestamp, record_data string"

# Tables with a fixed schema. They exist as empty tables in a new warehouse.
DECLARED_SCHEMAS = {
    **{table.name: table.stored_schema for table in RAW_TABLES},
    WATERMARKS: _WATERMARK_SCHEMA,
    LOAD_LOG: (
        f"{_WATERMARK_SCHEMA}, delivered_on date, "
        "rows_read bigint, rows_late bigint, rows_known bigint, rows_rejected bigint"
    ),
    SKIPPED: _SKIPPED_RECORD_SCHEMA,
    DEAD_LETTERS: _DEAD_LETTER_SCHEMA,
    QUARANTINE: _DEAD_LETTER_SCHEMA,
    CLOSED_DEAD_LETTERS: (
        "letter_id string, source_table string, record_id string, "
        "status string, closed_at timestamp"
    ),
    REFUSED_CORRECTIONS: _DEAD_LETTER_SCHEMA,
}
