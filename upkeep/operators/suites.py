"""The standard suites of data quality rules."""

from upkeep.operators.quality import Rule
from upkeep.schemas import ROOT_CAUSES, SEVERITIES, RawTable


def required(table: str, *columns: str) -> list[Rule]:
    """Build a ``not_null`` rule for each column."""
    return [Rule(table, column, "not_null") for column in columns]


def keys(table: str, *columns: str) -> list[Rule]:
    """Build ``not_null`` and ``unique`` rules for each column."""
    return [
        Rule(table, column, kind)
        for column in columns
        for kind in ("not_null", "unique")
    ]


def constraints(table: RawTable) -> list[Rule]:
    """Return the key constraints that a raw table must satisfy after every write."""
    return keys(table.name, *filter(None, (table.key, table.alternate_key)))


# Daily post-load checks on the raw tables.
RAW_CHECKS = (
    *required("raw_vehicles", "vehicle_id", "model"),
    *required("raw_fault_codes", "fault_id", "vehicle_id", "severity", "occurred_at"),
    Rule("raw_fault_codes", "severity", "accepted_values", values=SEVERITIES),
    *required(
        "raw_repair_logs", "repair_id", "vehicle_id", "repair_start", "mttr_hours"
    ),
    Rule("raw_repair_logs", "repair_end", "after_start", start="repair_start"),
    Rule("raw_repair_logs", "mttr_hours", "positive"),
    *required("raw_telemetry", "telemetry_id", "vehicle_id", "battery_soh_pct"),
    Rule("raw_telemetry", "battery_soh_pct", "range", low=0, high=100),
)

# Data contracts agreed with the producer of each feed.
DATA_CONTRACTS = (
    *keys("raw_fault_codes", "fault_id"),
    *required("raw_fault_codes", "vehicle_id"),
    Rule("raw_fault_codes", "severity", "accepted_values", values=SEVERITIES),
    Rule("raw_fault_codes", "odometer_at_fault_km", "range", low=0),
    Rule("raw_fault_codes", "*", "row_count", low=1_000, high=20_000),
    *keys("raw_repair_logs", "repair_id"),
    Rule("raw_repair_logs", "mttr_hours", "range", low=0.01, high=1_000),
    Rule("raw_repair_logs", "parts_cost_usd", "range", low=0),
    Rule("raw_repair_logs", "root_cause", "accepted_values", values=ROOT_CAUSES),
    *required("raw_telemetry", "telemetry_id"),
    Rule("raw_telemetry", "battery_soh_pct", "range", low=0, high=100),
    Rule("raw_telemetry", "battery_temp_c", "range", low=-20, high=80),
    Rule("raw_telemetry", "avg_regen_efficiency_pct", "range", low=0, high=100),
)

# Tests on the sources and outputs of the staging, intermediate and mart models.
MODEL_TESTS = (
    *keys("raw_vehicles", "vehicle_id", "vin"),
    *keys("raw_fault_codes", "fault_id"),
    *required("raw_fault_codes", "vehicle_id", "severity"),
    Rule("raw_fault_codes", "severity", "accepted_values", values=SEVERITIES),
    *keys("raw_repair_logs", "repair_id"),
    *required("raw_repair_logs", "vehicle_id"),
    *keys("raw_telemetry", "telemetry_id"),
    *required("raw_telemetry", "vehicle_id"),
    *keys("stg_vehicles", "vehicle_id", "vin"),
    *keys("stg_fault_codes", "fault_id"),
    *required("stg_fault_codes", "vehicle_id", "is_resolved"),
    Rule("stg_fault_codes", "severity", "accepted_values", values=SEVERITIES),
    *keys("stg_repair_logs", "repair_id"),
    *required("stg_repair_logs", "mttr_hours"),
    *keys("stg_telemetry", "telemetry_id"),
    *required("stg_telemetry", "battery_soh_pct"),
    *keys("int_vehicle_faults", "fault_id"),
    *keys("int_repair_enriched", "repair_id"),
    *required("mart_mttr", "component"),
    *required("mart_anomaly_alerts", "vehicle_id"),
    Rule(
        "mart_anomaly_alerts",
        "alert_level",
        "accepted_values",
        values=("critical", "warning"),
    ),
)

# Suites keyed by the name of their report table.
SUITES = {
    "raw_checks": RAW_CHECKS,
    "contract_suites": DATA_CONTRACTS,
    "model_tests": MODEL_TESTS,
}
