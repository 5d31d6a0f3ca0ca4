"""Predict the probability that a vehicle's component faults again within a month.

Time is split into equal-length windows, numbered backwards from the latest fault. A logistic
regression is trained on which vehicle-component pairs faulted in window 1, using features as of its
start, and then scores window 0 the same way. No data from window 0 leaks into the model, so it is a
valid holdout set.
"""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, unix_micros

from upkeep.functions.dates import DAY_MICROS, HOUR_MICROS
from upkeep.operators.staging import filter_dated_faults
from upkeep.sources.scratch import materialize, scratch_space

_TRAINING, _SCORING = 1, 0

# Feature expressions per vehicle-component pair. Ages and durations are measured in windows.
_FEATURES = {
    "pair_faults": "ln(prior_faults)",
    "pair_active_windows": "log1p(active_windows)",
    "pair_last_window": "log1p(last_window_faults)",
    "pair_last_quarter": "log1p(last_quarter_faults)",
    "pair_quiet_for": "log1p(quiet_for)",
    "pair_just_repaired": "log1p(last_window_repairs)",
    "vehicle_active_windows": "log1p(vehicle_active_windows)",
    "vehicle_history": "log1p(vehicle_history)",
    "vehicle_is_silent": "if(snapshots IS NULL, 1D, 0D)",
    "vehicle_age": "log1p(greatest(vehicle_age, vehicle_history))",
    "component_rate": "ln(component_rate)",
}

# L2 regularization strength, expressed as an equivalent number of training rows.
_L2_PENALTY_ROWS = 1.0

# Floating-point sums across partitions vary slightly; rounding weights keeps reruns reproducible.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class _Windows:
    """The end time of window 0 and the length of each window, in microseconds."""

    end: int
    length: int

    def age(self, micros_expr: str) -> str:
        """Build SQL for a timestamp's age, in windows, at the start of the ``target`` window."""
        return f"({self.end}L - (target + 1) * {self.length}L - {micros_expr}) / {self.length}"

    def per_target(self, events: DataFrame, time_col: str, *columns: str) -> DataFrame:
        """Explode each event into a training row and a scoring row, each with its ``age``."""
        return events.withColumn(
            "target", explode(lit([_TRAINING, _SCORING]))
        ).selectExpr(
            "target",
            "vehicle_id",
            *columns,
            f"{self.age(f'unix_micros({time_col})')} AS age",
        )


def repeat_fault_risk(
    faults: DataFrame,
    repairs: DataFrame,
    telemetry: DataFrame,
    vehicles: DataFrame,
    window_hours: int = 720,
    hold_out: bool = True,
) -> DataFrame:
    """Predict the window 0 fault ``probability`` for each vehicle and component with a prior fault.

    All inputs are staged tables. With ``hold_out``, window 0 ends at the latest fault, and
    ``had_fault`` is the observed label. Otherwise, it starts there and the result is a forecast.
    """
    faults = filter_dated_faults(faults)
    length = window_hours * HOUR_MICROS
    latest = faults.select(F.max(unix_micros("occurred_at"))).first()[0] or 0
    windows = _Windows(latest if hold_out else latest + length, length)

    pair_features = _build_pair_features(faults, repairs, windows)
    with scratch_space(faults.sparkSession) as materialize_temp:
        features = materialize_temp(
            _with_vehicle_features(pair_features, telemetry, vehicles, windows)
        )
        # Smooth the rate for rare components with a prior of one recent fault in ten pairs.
        rate_expr = (
            "(count_if(last_window_faults > 0) + 1) / (count(*) + 10) AS component_rate"
        )
        rates = materialize_temp(
            features.groupBy("target", "component").agg(expr(rate_expr))
        )
        examples = features.join(rates, ["target", "component"])
        probability = _fit_model(examples.filter(col("target") == _TRAINING))
        scored = examples.filter(col("target") == _SCORING).select(
            "vehicle_id",
            "component",
            "prior_faults",
            "had_fault",
            probability.alias("probability"),
        )
        return materialize(scored if hold_out else scored.drop("had_fault"))


def _build_pair_features(
    faults: DataFrame, repairs: DataFrame, windows: _Windows
) -> DataFrame:
    """Build each pair's label per ``target`` window, with features as of the window's start."""
    all_faults = windows.per_target(
        faults, "occurred_at", "component", "true AS is_fault"
    )
    all_repairs = windows.per_target(
        repairs, "repair_end", "component", "false AS is_fault"
    )
    keys = ["target", "vehicle_id", "component"]
    prior_filter = "FILTER (WHERE back >= 0)"
    return (
        all_faults.unionByName(all_repairs.filter("floor(age) = 0"))
        .groupBy(*keys, floor("age").alias("back"))
        .agg(
            expr("count_if(is_fault) AS faults"),
            expr("count_if(NOT is_fault) AS repairs"),
            expr("min(age) FILTER (WHERE is_fault) AS youngest"),
            expr("max(age) AS oldest"),
        )
        .groupBy(*keys)
        .agg(
            expr(f"sum(faults) {prior_filter} AS prior_faults"),
            expr("bool_or(back = -1) AS had_fault"),
            expr("sum(if(back = 0, faults, 0)) AS last_window_faults"),
            expr("sum(if(back BETWEEN 0 AND 2, faults, 0)) AS last_quarter_faults"),
            expr("sum(repairs) AS last_window_repairs"),
            expr(f"min(youngest) {prior_filter} AS quiet_for"),
            expr("max(oldest) AS history"),
            expr(f"count_if(faults > 0) {prior_filter} AS active_windows"),
        )
        .filter("prior_faults > 0")
    )


def _with_vehicle_features(
    pair_features: DataFrame,
    telemetry: DataFrame,
    vehicles: DataFrame,
    windows: _Windows,
) -> DataFrame:
    """Add each vehicle's age, fault history across all components and recent telemetry count."""
    cutoff = windows.end - (_TRAINING + 2) * windows.length
    recent_telemetry = telemetry.filter(f"recorded_at > timestamp_micros({cutoff}L)")
    snapshot_counts = (
        windows.per_target(recent_telemetry, "recorded_at")
        .filter("floor(age) = 0")
        .groupBy("target", "vehicle_id")
        .agg(count("*").alias("snapshots"))
    )
    vehicle_window = Window.partitionBy("target", "vehicle_id")
    return (
        pair_features.join(
            vehicles.select("vehicle_id", "manufactured_date"), "vehicle_id", "left"
        )
        .withColumns(
            {
                "vehicle_active_windows": F.sum("active_windows").over(vehicle_window),
                "vehicle_history": F.max("history").over(vehicle_window),
                "vehicle_age": expr(
                    windows.age(f"unix_date(manufactured_date) * {DAY_MICROS}D")
                ),
            }
        )
        .join(snapshot_counts, ["target", "vehicle_id"], "left")
    )


def _fit_model(examples: DataFrame) -> Column:
    """Fit the model and return its probability as a column expression.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    total, positives = examples.selectExpr("count(*)", "count_if(had_fault)").first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))

    columns = (f"{formula} AS {name}" for name, formula in _FEATURES.items())
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    training = assembler.transform(
        examples.selectExpr("double(had_fault) AS label", *columns)
    )
    training = training.select("label", "features").persist()
    try:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_L2_PENALTY_ROWS / total
        )
        model = regression.fit(training)
    finally:
        training.unpersist()

    terms = zip(
        [model.intercept, *model.coefficients], ["1", *_FEATURES.values()], strict=True
    )
    log_odds = " + ".join(
        f"{weight:.{_WEIGHT_DECIMALS}f}D * {formula}" for weight, formula in terms
    )
    return expr(f"1 / (1 + exp(-({log_odds})))")
