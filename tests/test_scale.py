"""Test query plan properties that affect cluster performance, and correctness under data skew."""

import bisect
import random
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from tests.support import utc, values
from upkeep.functions.frames import create_literal_df
from upkeep.operators.admission import (
    classify_full_load,
    classify_incremental_load,
    find_existing_ids,
    with_audit_columns,
)
from upkeep.operators.asof import asof_join
from upkeep.operators.quality import evaluate_rules
from upkeep.operators.relational import (
    first_per_key,
    join_lookup,
    label_duplicates,
    count_left_join_rows,
    with_salt,
)
from upkeep.operators.suites import SUITES
from upkeep.queries import dashboard, models, quality, reliability
from upkeep.schemas import FAULTS, VEHICLES
from upkeep.sources.feed_files import record_schema
from upkeep.sources.scratch import materialize
from upkeep.sources.tables import load_dataset


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).partition("+- == Initial Plan ==")[0]


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast joins disabled and an 8 KB AQE skew threshold."""
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "maxMetadataStringLength": "2000",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.forceOptimizeSkewedJoin": "false",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    return session


def make_skewed_df(spark, num_rows: int = 60_000):
    """Build a skewed DataFrame in which half the rows have key 0."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )


def test_scans_use_predicate_pushdown_and_column_pruning(cluster, datasets):
    faults_plan = get_executed_plan(
        dashboard.slice_faults(cluster, str(datasets["sample"]))
    )
    for predicate in ("In(component", "In(severity", "GreaterThanOrEqual(occurred_at"):
        assert predicate in faults_plan
    cost_plan = get_executed_plan(
        dashboard.cost_by_component(cluster, str(datasets["sample"]))
    )
    assert "In(component" in cost_plan and "Join" not in cost_plan
    assert (
        "<component:string,parts_cost_usd:decimal(10,2),labor_cost_usd:decimal(10,2)>"
        in cost_plan
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (models.etl_failure_rates, 1),
        (models.mart_failure_rates, 3),
        (models.mart_mttr, 2),
        (models.mart_vehicle_health, 3),
        (reliability.clipped_fault_baselines, 2),
        (reliability.trailing_anomaly_alerts, 2),
        (dashboard.fault_filter_totals, 3),
        (quality.raw_checks, 1),
    ],
)
def test_reports_have_expected_shuffle_count(cluster, datasets, query, shuffles):
    plan = get_executed_plan(query(cluster, str(datasets["sample"])))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "query", [dashboard.monthly_fault_trend, dashboard.monthly_repair_spend]
)
def test_gap_filling_reuses_exchange(cluster, datasets, query):
    assert "ReusedExchange" in get_final_plan(query(cluster, str(datasets["sample"])))


def test_join_with_aggregate_splits_skewed_partition(cluster):
    skewed_df = make_skewed_df(cluster)
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df)
    assert values(
        joined_df.groupBy("count").agg(count("id").alias("n")), "count", "n"
    ) == [
        (1, 30_000),
        (30_000, 30_000),
    ]


def test_join_row_count_preaggregates_hot_key_before_shuffle(cluster):
    skewed_df = make_skewed_df(cluster)
    lookup_df = cluster.range(4).selectExpr("id DIV 2 AS key")
    count_df = count_left_join_rows(
        skewed_df, {"key": lookup_df, "id": cluster.range(9)}
    )
    assert values(count_df, "row_count") == [
        skewed_df.join(lookup_df, "key", "left").count()
    ]
    plan = get_executed_plan(count_left_join_rows(skewed_df, {"key": lookup_df}))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*HashAggregate.*partial_sum", plan
    )


def test_rule_evaluation_scans_each_table_once(cluster, datasets):
    tables = load_dataset(cluster, str(datasets["sample"]))
    assert (
        get_executed_plan(evaluate_rules(tables, SUITES["contract_suites"])).count(
            "FileScan"
        )
        == 3
    )


@pytest.mark.parametrize(
    ("busy_rows", "scans"), [(10**6, 2), (1_000, 4)], ids=["calm", "busy"]
)
def test_asof_join_rescans_and_redistributes_only_for_hot_keys(
    cluster, busy_rows, scans
):
    skewed_df = materialize(
        make_skewed_df(cluster).withColumn("at", timestamp_seconds(col("id") * 60))
    )
    joined_df = asof_join(
        skewed_df,
        skewed_df.toDF("key", "reading", "taken"),
        "key",
        "at",
        "taken",
        busy_rows,
    )
    assert get_executed_plan(joined_df).count(
        "FileScan"
    ) == scans and "Join" not in get_executed_plan(joined_df)
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("reading").alias("matched")
    )
    match_counts = values(partition_counts_df, "matched")
    assert sum(match_counts) == 60_000 and (max(match_counts) < 12_000) == (scans == 4)


def test_label_duplicates_distributes_hot_key_across_partitions(cluster):
    skewed_df = make_skewed_df(cluster, 600_000).withColumn(
        "fate", expr("if(id = 0, 'excused', NULL)")
    )
    labelled_df = label_duplicates(
        with_salt(skewed_df, "id"), "key", [asc("id")], "fate", "repeat"
    )
    assert values(labelled_df.filter("key = 0 AND fate IS NULL"), "id") == [2]
    partition_counts_df = labelled_df.groupBy(spark_partition_id()).agg(
        count("fate").alias("losers")
    )
    label_counts = values(partition_counts_df, "losers")
    assert sum(label_counts) == 299_999 and max(label_counts) < sum(label_counts) / 5


@pytest.mark.parametrize("table", [VEHICLES, FAULTS], ids=["registry", "events"])
def test_load_classification_is_deterministic_for_task_retries(spark, table):
    landing_df = create_literal_df(spark, [], record_schema(table))
    stored_df = create_literal_df(spark, [], table.stored_schema)
    incremental_df = classify_incremental_load(
        landing_df, table, stored_df, {"2025-01-01": 0}
    )
    for classified_df in (classify_full_load(landing_df, table), incremental_df):
        audited_df = with_audit_columns(classified_df, table, lit(None))
        assert audited_df._jdf.queryExecution().analyzed().deterministic()


def test_full_records_are_shuffled_twice_and_never_by_id_alone(cluster, capsys):
    landing_df = materialize(create_literal_df(cluster, [], record_schema(FAULTS)))
    stored_df = materialize(create_literal_df(cluster, [], FAULTS.stored_schema))
    classify_incremental_load(landing_df, FAULTS, stored_df, {"2025-01-01": 0}).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    shuffles = re.findall(r"Exchange\nInput .*record_data.*\nArguments: (.*)", plan)
    assert len(shuffles) == 2
    assert not any(
        re.match(r"hashpartitioning\(fault_id#\d+, \d+\)", partitioning)
        for partitioning in shuffles
    )


def test_large_batch_of_mostly_new_ids_does_not_shuffle_history(cluster):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    history_df = materialize(cluster.range(200_000))
    batch_df = materialize(cluster.range(199_990, 300_000))
    assert "SortMergeJoin" in get_executed_plan(
        find_existing_ids(history_df, batch_df, "id")
    )

    existing_ids_df = find_existing_ids(history_df, batch_df, "id", materialize)
    assert "Exchange hashpartitioning" not in get_executed_plan(existing_ids_df)
    assert values(existing_ids_df, "id") == list(range(199_990, 200_000))


def test_first_per_key_applies_partial_group_limit_before_shuffle(cluster):
    plan = get_executed_plan(first_per_key(make_skewed_df(cluster), "key", [asc("id")]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "busy_rows", [0, 200, 10_000], ids=["all busy", "one busy", "none busy"]
)
def test_asof_join_matches_reference_implementation(spark, busy_rows):
    rng = random.Random(3)

    def generate_rows() -> list[tuple]:
        keys = ["hot"] * 5 + ["a", "b", "c", None]
        timestamps = [
            utc("2024-01-01") + timedelta(minutes=20 * n) for n in range(400)
        ] + [None] * 9
        return [
            (rng.choice(keys), rng.choice(timestamps), row_id) for row_id in range(400)
        ]

    events = generate_rows()
    readings = generate_rows()
    expected = []
    for key, event_time, event_id in events:
        candidates = sorted(
            (ts, n)
            for k, ts, n in readings
            if k == key and None not in (k, ts, event_time)
        )
        index = bisect.bisect_right(candidates, (event_time, len(readings)))
        expected.append((event_id, candidates[index - 1][1] if index else None))

    joined_df = asof_join(
        create_literal_df(spark, events, "key string, happened timestamp, event int"),
        create_literal_df(spark, readings, "key string, taken timestamp, reading int"),
        "key",
        "happened",
        "taken",
        busy_rows,
    )
    assert values(joined_df, "event", "reading") == expected
