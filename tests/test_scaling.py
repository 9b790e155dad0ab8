"""Tests for query plan scalability properties that timing on small datasets cannot reveal."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from cartwright.operators.joins import lookup, salted_lookup
from cartwright.operators.ordered import OrderedGroups
from cartwright.operators.ranking import top_k
from cartwright.operators.sessions import aggregate_sessions
from cartwright.operators.skew import hot_keys, thin_floods
from cartwright.plans.behaviour.discovery import top_search_terms
from cartwright.plans.shop import SESSION_GAP, with_previous_event
from cartwright.session import child_session
from cartwright.sources.scratch import materialize
from tests.comparing import rows_of


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with AQE and automatic broadcast joins disabled."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return child_session(spark, conf)


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_keys_detects_only_high_frequency_keys(spark):
    df = spark.range(30_000).withColumn(
        "key", expr("decode(id % 3, 0, 7, 1, NULL, id)")
    )
    assert rows_of(df.filter(hot_keys(df, ["key"])).select("key").distinct()) == [
        (None,),
        (7,),
    ]
    assert hot_keys(df, ["id"]) is None


def test_only_hot_keys_are_deduplicated(spark):
    df = (
        spark.range(9_000)
        .selectExpr("greatest(id, 3000) AS id")
        .union(spark.range(4_000, 4_001))
    )
    expected = sorted([4_000, *range(3_000, 9_000)])
    assert rows_of(thin_floods(df, ["id"])) == [(row_id,) for row_id in expected]


def test_slice_boundary_sample_also_detects_heavily_duplicated_rows(spark):
    df = spark.range(9_000).selectExpr("0 AS key", "greatest(id, 3000) AS id")
    deduplicated = OrderedGroups(["key"], ["id"], sized_by=df).thin_floods(df)
    assert rows_of(deduplicated, "id") == [(row_id,) for row_id in range(3_000, 9_000)]


def test_single_group_with_equal_timestamps_is_split_across_partitions(unaided):
    df = unaided.range(20_000).withColumn("ts", lit(0))
    ranked = OrderedGroups([], ["ts", "id"], sized_by=df).running_sum(df, rank=lit(1))
    assert ranked.filter("rank != id + 1").isEmpty()
    assert largest_task_share(ranked) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_distributes_identical_rows_across_partitions(unaided, how):
    df = materialize(
        unaided.range(30_000).selectExpr("if(id < 2000, id, id % 2) AS key")
    )
    lookup_df = unaided.range(1, 1_000).selectExpr("id AS key", "-id AS value")
    joined = salted_lookup(df, lookup_df, "key", how)
    assert rows_of(joined) == rows_of(df.join(lookup_df, "key", how))
    assert largest_task_share(joined) < 0.3


def test_salted_lookup_distributes_shuffled_rows_using_source_hot_keys(unaided):
    source_df = materialize(
        unaided.range(30_000).selectExpr("id", "if(id < 2000, id, id % 2) AS key")
    )
    df = source_df.groupBy("id").agg(F.max("key").alias("key"))
    lookup_df = unaided.range(1, 1_000).selectExpr("id AS key", "-id AS value")
    joined = salted_lookup(df, lookup_df, "key", sized_by=source_df)
    assert rows_of(joined) == rows_of(df.join(lookup_df, "key", "left"))
    assert (
        largest_task_share(joined)
        < 0.3
        < largest_task_share(lookup(df, lookup_df, "key"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations(spark, final_plan, how):
    session = child_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        },
    )
    df = session.range(90_000).withColumn("key", expr("if(id % 3 = 0, 0, id % 1000)"))
    lookup_df = session.range(2_000).groupBy((col("id") % 500).alias("key")).count()

    def sum_by_key(joined):
        return joined.groupBy("key").agg(*(F.sum(name) for name in joined.columns))

    assert "skew=true" in final_plan(sum_by_key(lookup(df, lookup_df, "key", how)))
    assert "skew=true" not in final_plan(sum_by_key(df.join(lookup_df, "key", how)))


def test_hot_key_does_not_cause_excessive_log_scans(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id)) AS event_ts"
    events = spark.range(20_000).selectExpr(
        "id AS event_id", "if(id % 2 = 0, 0, id) AS user_id", ts_expr
    )
    events = events.mapInArrow(count_rows, events.schema).withColumn("url", lit("/"))

    with_previous_event(events, "user_id", "url").collect()
    assert rows_read.value == 20_000
    aggregate_sessions(
        events, "user_id", "event_ts", "event_id", SESSION_GAP, count("*")
    ).collect()
    assert rows_read.value == 3 * 20_000


def test_top_k_prunes_each_group_before_shuffle(spark, final_plan):
    df = spark.range(1_000).withColumn("key", col("id") % 2)
    assert "row_number(), 3, Partial" in final_plan(
        top_k(df, ["key"], ["id"], 3, "rank")
    )


def test_json_is_parsed_once_after_pushdown_and_column_pruning(
    spark, small_shop, final_plan
):
    session = child_session(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(top_search_terms(session, small_shop))
    assert plan.count("StructField(q,") == 1
    assert "EqualTo(event_name,search)" in plan and "url" not in plan
