"""Tests for data skew: a hot key with a third of all rows must not be processed by a single task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docloom.operators import rollup
from docloom.operators.lookup import lookup
from docloom.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    preceding_max,
    preceding_sum,
    top_k_per_group,
    with_position,
)
from docloom.plans.offers import DEFAULT_CUTOFF
from docloom.session import TASK_ROWS_CONF
from docloom.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import settings

# Make a small table behave like a large one: disable broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 5 != 0, (F.col("id") % 500).cast("string")
    )
    return spark.range(30_000, numPartitions=4).select(
        "id", key.alias("key"), (F.xxhash64("id") % 1000).alias("value")
    )


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_groups_are_sliced_and_match_standard_window_aggregates(spark, skewed):
    with settings(spark, {TASK_ROWS_CONF: 1000, "spark.sql.shuffle.partitions": 16}):
        groups = OrderedGroups.of(skewed, ["key"], [F.desc("id")])
        (max_slice_size,) = (
            groups.rows.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()
        )
        result = groups.with_earlier(
            total=preceding_sum(F.col("value")), peak=preceding_max(F.col("value"))
        ).result()
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = {
        "total": F.zeroifnull(F.sum("value").over(preceding_window)),
        "peak": F.max("value").over(preceding_window),
    }
    assert max_slice_size < 2000
    assert_same_rows(result, skewed.withColumns(expected_columns))


def test_global_row_positions_have_no_gaps(spark, skewed):
    with settings(spark, {TASK_ROWS_CONF: 1000}):
        assert (
            with_position(skewed.repartition(5), ["id"])
            .filter("position = id + 1")
            .count()
            == 30_000
        )


def test_top_k_prunes_rows_before_shuffle(skewed):
    assert "Partial" in get_executed_plan(top_k_per_group(skewed, ["key"], ["id"], 2))


def test_lookup_uses_skew_join_for_hot_key(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id AS _id", "string(id) AS key")
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(
            lookup(skewed, lookup_df, "key", "key", "matches", null_matches=False)
        )


def test_hot_offer_uses_skew_join_despite_downstream_rollup_on_same_key(spark, odd_dir):
    exploded_weights = F.explode(F.sequence(F.lit(1), F.lit(100)))
    events_df = read_table(spark, odd_dir, "offer_events").withColumn(
        "weight", exploded_weights
    )
    with settings(spark, LARGE_TABLE_CONF):
        matched_df = rollup.match_events_to_offers(
            events_df.repartition(4),
            read_table(spark, odd_dir, "offers"),
            DEFAULT_CUTOFF,
        )
        assert "skew=true" in get_executed_plan(rollup.summarize(matched_df))
