"""Validate models and approximate queries using invariants, holdout data and exact references."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import day, read_table, records, utc, values
from upkeep.functions.dates import DAY_MICROS, HOUR_MICROS, timestamp_literal
from upkeep.functions.frames import create_literal_df
from upkeep.operators import fault_risk, intervals
from upkeep.operators.fault_risk import repeat_fault_risk
from upkeep.queries.sandbox import dataset_models
from upkeep.schemas import SEVERITIES

parametrize_datasets = pytest.mark.parametrize("kind", ["sample", "odd", "empty"])


def parametrize_query(name: str):
    return pytest.mark.parametrize("name", [name])


def month(month_index: int):
    return day(f"{month_index // 12:04d}-{month_index % 12 + 1:02d}-01")


def make_time_series(spark, counts_by_component: dict[str, list[float]]):
    rows = [
        (month(2021 * 12 + offset), component, float(count))
        for component, counts in counts_by_component.items()
        for offset, count in enumerate(counts)
    ]
    return create_literal_df(spark, rows, "ds date, component string, y double")


def read_dated_faults(dataset, valid_only=True) -> list[dict]:
    return [
        fault
        for fault in read_table(dataset, "raw_fault_codes")
        if None not in (fault["component"], fault["occurred_at"])
        and (fault["severity"] in SEVERITIES or not valid_only)
    ]


def assert_valid_forecast(
    rows: list[dict], keys: list[str], faults: list[dict]
) -> None:
    """Assert that each series with at least six months of data has a three-month forecast.

    Each row must have the correct historical mean and a prediction strictly within its bounds.
    """
    counts = defaultdict(Counter)
    for fault in faults:
        timestamp = fault["occurred_at"]
        counts[tuple(fault[key] for key in keys)][
            timestamp.year * 12 + timestamp.month - 1
        ] += 1
    expected = {
        (*key, month(max(monthly_counts) + horizon)): monthly_counts.total()
        / len(monthly_counts)
        for key, monthly_counts in counts.items()
        if len(monthly_counts) >= 6 and None not in key
        for horizon in (1, 2, 3)
    }
    actual = {
        tuple(r[key] for key in [*keys, "forecast_month"]): r["historical_mean"]
        for r in rows
    }
    assert len(rows) == len(expected)
    assert actual == pytest.approx(expected)
    assert all(
        row["lower_bound"] < row["predicted_faults"] < row["upper_bound"]
        for row in rows
    )


@parametrize_datasets
@parametrize_query("failure_forecast")
def test_forecasts_each_component(result_of, datasets, name, kind):
    assert_valid_forecast(
        result_of(name, kind), ["component"], read_dated_faults(datasets[kind], False)
    )


@parametrize_datasets
@parametrize_query("fleet_failure_forecast")
def test_forecasts_each_fleet_and_component(result_of, datasets, name, kind):
    fleets = {
        v["vehicle_id"]: v["fleet_id"]
        for v in read_table(datasets[kind], "raw_vehicles")
    }
    faults = read_dated_faults(datasets[kind], False)
    faults = [
        {**fault, "fleet_id": fleets.get(fault["vehicle_id"])} for fault in faults
    ]
    assert_valid_forecast(result_of(name, kind), ["fleet_id", "component"], faults)


STAGING_MODELS = ("stg_fault_codes", "stg_repair_logs", "stg_telemetry", "stg_vehicles")


def compute_roc_auc(scores: pd.DataFrame) -> float:
    """Compute ROC AUC from the Mann-Whitney U statistic. A constant model scores 0.5."""
    num_positives = scores.had_fault.sum()
    u_stat = (
        scores.probability.rank()[scores.had_fault].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_stat / (num_positives * (len(scores) - num_positives))


@parametrize_datasets
@parametrize_query("fault_risk_30d")
def test_fault_risk_on_holdout_month(result_of, datasets, name, kind):
    faults = [
        fault
        for fault in read_dated_faults(datasets[kind])
        if fault["vehicle_id"] is not None
    ]
    latest = max((fault["occurred_at"] for fault in faults), default=None)
    prior, holdout = Counter(), Counter()
    for fault in faults:
        counts = (
            holdout if latest - fault["occurred_at"] < timedelta(hours=720) else prior
        )
        counts[fault["vehicle_id"], fault["component"]] += 1

    rows = result_of(name, kind)
    actual = [
        (r["vehicle_id"], r["component"], r["prior_faults"], r["had_fault"])
        for r in rows
    ]
    assert sorted(actual) == sorted(
        (*pair, count, pair in holdout) for pair, count in prior.items()
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if kind == "sample":
        scores = pd.DataFrame(rows)
        assert compute_roc_auc(scores) > 0.75
        assert scores.probability.mean() == pytest.approx(
            scores.had_fault.mean(), abs=0.04
        )


@parametrize_datasets
@parametrize_query("fault_risk_outlook")
def test_outlook_counts_all_faults_per_vehicle_and_component(
    result_of, datasets, name, kind
):
    faults = [
        fault
        for fault in read_dated_faults(datasets[kind])
        if fault["vehicle_id"] is not None
    ]
    rows = result_of(name, kind)
    actual = {
        (row["vehicle_id"], row["component"]): row["prior_faults"] for row in rows
    }
    assert actual == Counter(
        (fault["vehicle_id"], fault["component"]) for fault in faults
    )
    assert all(0 <= row["probability"] <= 1 and "had_fault" not in row for row in rows)


def test_outlook_backtest_predicts_next_month(spark, data_dir):
    models = dataset_models(spark, str(data_dir / "sf0.01"))
    faults, *other_dfs = (models[name] for name in STAGING_MODELS)
    cutoff = utc("2024-09-01")
    outlook = repeat_fault_risk(
        faults.where(faults.occurred_at <= timestamp_literal(cutoff)),
        *other_dfs,
        hold_out=False,
    )
    in_next_month = faults.occurred_at.between(
        timestamp_literal(cutoff), timestamp_literal(cutoff + timedelta(hours=720))
    )
    faulted_pairs = set(values(faults.where(in_next_month), "vehicle_id", "component"))
    scores = pd.DataFrame(records(outlook))
    scores["had_fault"] = [
        pair in faulted_pairs for pair in zip(scores.vehicle_id, scores.component)
    ]
    assert compute_roc_auc(scores) > 0.7


def test_counts_all_active_windows_in_long_history(spark):
    window_micros = 720 * HOUR_MICROS
    key_exprs = ("'V' AS vehicle_id", "'pump' AS component")
    faults = spark.range(100).selectExpr(
        *key_exprs, f"timestamp_micros(id * {window_micros}) AS occurred_at"
    )
    repairs = faults.withColumnRenamed("occurred_at", "repair_end").limit(0)
    features = fault_risk._build_pair_features(
        faults, repairs, fault_risk._Windows(200 * window_micros, window_micros)
    )
    assert values(features, "active_windows") == [100, 100]


def test_fault_risk_ignores_data_after_cutoff(spark, data_dir):
    models = dataset_models(spark, str(data_dir / "sf0.001"))
    faults, repairs, telemetry, vehicles = (models[name] for name in STAGING_MODELS)
    latest = max(
        values(faults.dropna(subset=["component", "occurred_at"]), "occurred_at")
    )
    cutoff = timestamp_literal(latest - timedelta(hours=720))
    filtered_dfs = (
        faults.where(
            (faults.occurred_at <= cutoff)
            | (faults.occurred_at == timestamp_literal(latest))
        ),
        repairs.where(repairs.repair_end <= cutoff),
        telemetry.where(telemetry.recorded_at <= cutoff).repartition(3),
    )
    columns = ("vehicle_id", "component", "probability")
    expected = values(repeat_fault_risk(faults, repairs, telemetry, vehicles), *columns)
    assert values(repeat_fault_risk(*filtered_dfs, vehicles), *columns) == expected


def fit_weibull_newton(
    complete: list[float], censored: list[float]
) -> tuple[float, float]:
    """Estimate the Weibull shape and scale from all intervals using Newton's method."""
    max_interval = max(complete + censored)
    logs = np.log(np.array(complete + censored, dtype=np.longdouble) / max_interval)
    shape = np.longdouble(0.01)
    for _ in range(200):
        weights = np.exp(shape * logs)
        weighted_mean = np.average(logs, weights=weights)
        gradient = 1 / shape + logs[: len(complete)].mean() - weighted_mean
        shape += gradient / (
            1 / shape**2 + np.average((logs - weighted_mean) ** 2, weights=weights)
        )
    return float(shape), float(
        max_interval * (weights.sum() / len(complete)) ** (1 / shape)
    )


@parametrize_datasets
@parametrize_query("fault_interval_fit")
def test_weibull_fit_matches_reference(result_of, datasets, name, kind):
    fault_times = defaultdict(set)
    for fault in read_dated_faults(datasets[kind]):
        if fault["vehicle_id"] is not None:
            fault_times[fault["component"], fault["vehicle_id"]].add(
                fault["occurred_at"]
            )
    latest = max(map(max, fault_times.values()), default=None)
    complete = defaultdict(list)
    censored = defaultdict(list)
    for (component, _), timestamps in fault_times.items():
        *gaps, last_gap = np.diff([*sorted(timestamps), latest]) / timedelta(days=1)
        complete[component] += gaps
        censored[component] += [last_gap] if last_gap else []

    fits = {row.pop("component"): list(row.values()) for row in result_of(name, kind)}
    assert fits.keys() == {
        component for component, gaps in complete.items() if len(gaps) >= 30
    }
    for component, fit in fits.items():
        gaps, censored_gaps = complete[component], censored[component]
        expected = (
            len(gaps),
            len(censored_gaps),
            np.mean(gaps),
            *fit_weibull_newton(gaps, censored_gaps),
        )
        assert fit == pytest.approx(expected, rel=1e-8)


def test_weibull_fit_handles_extreme_shapes(spark):
    rng = np.random.default_rng(1)
    samples = {
        str(shape): [
            max(int(days * DAY_MICROS), 1) for days in 30 * rng.weibull(shape, 5_000)
        ]
        for shape in (0.25, 3, 1e6)
    }
    unfittable = {"few": list(range(1, 30)), "equal": [5] * 40}
    rows = [
        (name, gap, True)
        for name, gaps in (samples | unfittable).items()
        for gap in gaps
    ]
    gaps = create_literal_df(
        spark, rows, "component string, micros bigint, is_complete boolean"
    )
    fits = values(intervals.fit_weibull(gaps), "component", "shape", "scale_days")
    assert [name for name, *_ in fits] == sorted(samples)
    for name, shape, scale_days in fits:
        expected = fit_weibull_newton(samples[name], [])
        assert (shape, scale_days * DAY_MICROS) == pytest.approx(expected, rel=1e-8)


@parametrize_datasets
@parametrize_query("approx_mttr_quantiles")
def test_approx_quantiles_are_within_rank_error(result_of, datasets, name, kind):
    groups = defaultdict(list)
    for repair in read_table(datasets[kind], "raw_repair_logs"):
        start, end, hours = (
            repair["repair_start"],
            repair["repair_end"],
            repair["mttr_hours"],
        )
        if None not in (start, end, hours) and hours > 0 and end > start:
            groups[repair["component"], repair["severity"]].append(hours)

    for row in result_of(name, kind):
        hours = sorted(groups.pop((row["component"], row["severity"])))
        assert row["total_repairs"] == len(hours)
        for percentile in (50, 90, 99):
            ranks = [
                n
                for n, value in enumerate(hours, 1)
                if value == row[f"p{percentile}_hours"]
            ]
            assert (
                min(abs(n - percentile / 100 * len(hours)) for n in ranks)
                <= len(hours) / 1000 + 1
            )
    assert not groups


@parametrize_datasets
@parametrize_query("approx_vehicle_coverage")
def test_approx_coverage_is_close_to_exact_distinct_count(
    result_of, datasets, name, kind
):
    groups = defaultdict(list)
    for fault in read_dated_faults(datasets[kind]):
        for component in (fault["component"], None):
            for period in (fault["occurred_at"].date().replace(day=1), None):
                groups[component, period].append(fault["vehicle_id"])

    for row in result_of(name, kind):
        vehicle_ids = groups.pop((row["component"], row["period_month"]))
        assert row["faults"] == len(vehicle_ids)
        assert row["approx_vehicles"] == pytest.approx(
            len(set(vehicle_ids) - {None}), rel=0.03, abs=1
        )
    assert not groups
