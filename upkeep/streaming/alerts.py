"""Fault-spike alerts updated incrementally from a stream of raw faults."""

from pyspark.sql import DataFrame

from upkeep.operators.failure_rates import RATE_KEYS, monthly_fault_counts
from upkeep.operators.spikes import PAIR, Thresholds, spike_alerts
from upkeep.operators.staging import stage_faults, stage_vehicles
from upkeep.plans.layout import merge_totals, upsert_by_key
from upkeep.sources.warehouse import Parts, Warehouse
from upkeep.streaming.runner import run_exactly_once

ALERTS_TABLE = "live_anomaly_alerts"
FAULT_COUNTS_TABLE = "live_fault_counts"


def follow_alerts(
    warehouse: Warehouse,
    raw_faults: DataFrame,
    raw_vehicles: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> None:
    """Update the alerts table to match `spike_alerts` over all faults received so far.

    A fault shifts the baseline of its vehicle-component pair, which can create, update or delete an
    alert in any of that pair's months. Each micro-batch is therefore merged into stored monthly
    counts, from which the affected pairs are rescored. Historical faults are never reread, and a
    monthly alert partition is rewritten only if an affected pair has or had an alert in it.
    """
    vehicles = stage_vehicles(raw_vehicles)

    def update_alerts(batch_df: DataFrame, _: int) -> dict[str, Parts]:
        batch_counts = monthly_fault_counts(batch_df)
        existing_parts = warehouse.find(FAULT_COUNTS_TABLE)
        count_parts = merge_totals(
            warehouse, FAULT_COUNTS_TABLE, existing_parts, batch_counts, RATE_KEYS
        )

        affected_keys = batch_df.select(*PAIR).distinct()
        affected_counts = warehouse.read(count_parts).join(affected_keys, PAIR, "semi")
        alerts = spike_alerts(affected_counts, vehicles, thresholds)
        alert_parts = upsert_by_key(
            warehouse, ALERTS_TABLE, alerts, PAIR, "period_month", affected_keys
        )
        return {FAULT_COUNTS_TABLE: count_parts, ALERTS_TABLE: alert_parts}

    faults = stage_faults(raw_faults).filter("component IS NOT NULL")
    run_exactly_once(
        warehouse,
        ALERTS_TABLE,
        faults.select(*PAIR, "severity", "occurred_at"),
        update_alerts,
    )
