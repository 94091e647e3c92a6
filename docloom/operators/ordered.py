"""Ordered operations within groups that tolerate data skew.

A window function processes each key in a single task. This module counts rows per key first and range-partitions
oversized groups into slices. Each slice is then processed independently, seeded with a small summary of the preceding
slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docloom.functions.values import is_in_list
from docloom.session import materialize, get_max_task_rows

SLICE_COLUMN = "_slice"
# Slices are hash-partitioned, so keep them well below the row limit to balance load when several share a task.
_SLICES_PER_LIMIT = 4


class Total(NamedTuple):
    """An aggregate over preceding rows, with a function that combines two nullable partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> Total:
    """Define a running sum over preceding rows (0 if there are none)."""
    return Total(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def preceding_max(value: Column) -> Total:
    """Define a running maximum over preceding rows (null if there are none)."""
    return Total(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``. Only duplicate rows may tie in the ordering.

    ``SLICE_COLUMN`` increases with the sort order in sliced groups and is null in all other groups.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        has_copies: bool = False,
    ) -> "OrderedGroups":
        """Count rows per group and split skewed groups into slices. Scans ``df`` more than once.

        With P shuffle partitions, only the P largest groups can exceed the average partition size, so at most P
        skewed keys are collected. Duplicate rows cannot be split across slices, so ``has_copies`` deduplicates the
        skewed groups; other groups keep their duplicates.
        """
        spark = df.sparkSession
        max_task_rows = get_max_task_rows(spark)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        group_hash = f"xxhash64({', '.join(['0', *keys])})"
        group_sizes = df.groupBy(F.expr(group_hash)).count()
        skewed_groups = dict(
            group_sizes.filter(F.col("count") > max_task_rows)
            .orderBy(F.desc("count"))
            .limit(num_partitions)
            .collect()
        )
        unsliced = df.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))
        if not skewed_groups:
            return cls(unsliced, keys, order, is_sliced=False)
        is_skewed = is_in_list(group_hash, skewed_groups)
        num_slices = min(
            num_partitions,
            math.ceil(_SLICES_PER_LIMIT * sum(skewed_groups.values()) / max_task_rows),
        )
        skewed_rows = (
            df.filter(is_skewed).distinct() if has_copies else df.filter(is_skewed)
        )
        sliced = skewed_rows.repartitionByRange(num_slices, *keys, *order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
        # Range bounds are sampled, so materialize the result to ensure all downstream steps see the same slices.
        return cls(
            unsliced.filter(~is_skewed).unionByName(materialize(sliced)),
            keys,
            order,
            is_sliced=True,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply ``func`` to the rows. It must preserve the key, order and slice columns."""
        return replace(self, rows=func(self.rows))

    def with_carried(self, **totals: Total) -> "OrderedGroups":
        """Add a column for each total, aggregated over the group's preceding slices (null in the first slice)."""
        if not self.is_sliced:
            typed_nulls = {
                name: F.when(F.lit(False), total.value)
                for name, total in totals.items()
            }
            return replace(self, rows=self.rows.withColumns(typed_nulls))
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_key = F.struct(SLICE_COLUMN, *self.keys)
        preceding_totals = (
            self.rows.filter(F.col(SLICE_COLUMN).isNotNull())
            .groupBy(SLICE_COLUMN, *self.keys)
            .agg(
                *(
                    total.aggregate(total.value).alias(name)
                    for name, total in totals.items()
                )
            )
            .select(
                slice_key.alias("_run"),
                *(
                    total.aggregate(F.col(name)).over(window).alias(name)
                    for name, total in totals.items()
                ),
            )
        )
        # Safe to broadcast: at most P keys across at most P consecutive ranges produce fewer than 2P rows.
        return replace(
            self,
            rows=self.rows.join(
                F.broadcast(preceding_totals), slice_key == F.col("_run"), "left"
            ).drop("_run"),
        )

    def with_earlier(self, **totals: Total) -> "OrderedGroups":
        """Add a column for each total, aggregated over all preceding rows in the group."""
        window = (
            Window.partitionBy(*self.keys, SLICE_COLUMN)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_totals = {
            name: total.combine(F.col(name), total.aggregate(total.value).over(window))
            for name, total in totals.items()
        }
        return replace(
            self, rows=self.with_carried(**totals).rows.withColumns(running_totals)
        )

    def in_order(self) -> DataFrame:
        """Repartition and sort so that each slice of a group is contiguous and ordered within one partition."""
        return self.rows.repartition(*self.keys, SLICE_COLUMN).sortWithinPartitions(
            *self.keys, SLICE_COLUMN, *self.order
        )

    def result(self) -> DataFrame:
        return self.rows.drop(SLICE_COLUMN)


def with_position(
    df: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number ``position`` within each group, or globally if ``keys`` is empty."""
    numbered = (
        OrderedGroups.of(df, keys, order)
        .with_earlier(position=preceding_sum(F.lit(1)))
        .result()
    )
    return numbered.withColumn("position", F.col("position") + 1)


def top_k_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Spark prunes to ``k`` per group before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def draw(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows with distinct ``key`` values, based on the key's hash.

    A plain limit would send ``sample_size`` rows from every task to one partition. Filtering by hash first shuffles
    little more than the result.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    (num_keys,) = df.agg(F.approx_count_distinct(key)).first()
    return (
        df.filter(normalized_hash * num_keys <= 2 * sample_size + 20)
        .dropDuplicates([key])
        .orderBy(normalized_hash)
        .limit(sample_size)
    )


def best_scores(df: DataFrame, query_col: str, item_col: str, k: int) -> DataFrame:
    """Return the top ``k`` items per query by ``score`` rounded to six decimals, breaking ties by ``item_col``."""
    return top_k_per_group(df, [query_col], [F.round("score", 6).desc(), item_col], k)
