"""Key-based merges and bulk updates for collections."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.operators.lookup import join_on_key

SOURCE = "_source"


class MergeError(ValueError):
    """Raised when a source key is duplicated or has no matching target row."""


def check_source_keys(target: DataFrame, source: DataFrame, on: str) -> None:
    """Raise ``MergeError`` unless each source key is unique and matches a target row. Reads only the key column."""
    tagged_keys = source.select(on, F.lit(True).alias("in_source")).union(
        target.select(on, F.lit(False))
    )
    violations = (
        tagged_keys.groupBy(on)
        .agg(
            F.expr("count_if(in_source) AS sources"),
            F.expr("count_if(NOT in_source) AS targets"),
        )
        .filter(
            (F.col("sources") > 0)
            & (F.expr("sources > 1 OR targets = 0") | F.col(on).isNull())
        )
        .agg(
            F.count("*").alias("keys"),
            F.expr("count_if(sources > 1) AS repeated"),
            F.min(on).alias("example"),
        )
        .first()
    )
    if violations["keys"]:
        raise MergeError(
            f"cannot merge on {on}: {violations.repeated} source keys are repeated and "
            f"{violations['keys'] - violations.repeated} others match no target, for example {violations.example!r}"
        )


def match_sources(target: DataFrame, source: DataFrame, on: str) -> DataFrame:
    """Validate the keys, then left join the source onto the target as the struct ``SOURCE`` (null if unmatched)."""
    check_source_keys(target.join(source.select(on), on, "semi"), source, on)
    return target.join(
        source.select(on, F.struct(*source.columns).alias(SOURCE)), on, "left"
    )


def merge_into(target: DataFrame, source: DataFrame, on: str = "_id") -> DataFrame:
    """Return the target with matched rows updated from the source columns. Unmatched rows are unchanged."""
    return (
        match_sources(target, source, on)
        .withColumns(_merged_columns(target, source, on))
        .drop(SOURCE)
    )


def get_upsert_rows(target: DataFrame, source: DataFrame, on: str = "_id") -> DataFrame:
    """Return only the rows that ``merge_into`` updates, for an upsert. A small source avoids shuffling the target."""
    matched = match_sources(target, source, on).filter(F.col(SOURCE).isNotNull())
    return matched.withColumns(_merged_columns(target, source, on)).drop(SOURCE)


def _merged_columns(target: DataFrame, source: DataFrame, on: str) -> dict[str, Column]:
    is_matched = F.col(SOURCE).isNotNull()
    return {
        name: F.when(is_matched, F.col(SOURCE)[name]).otherwise(
            F.col(name) if name in target.columns else None
        )
        for name in source.columns
        if name != on
    }


def update_where(
    documents: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that satisfy ``condition`` and flag them in a boolean ``matched`` column."""
    flagged = documents.withColumn("matched", condition.eqNullSafe(True))
    return flagged.withColumns(
        {
            name: F.when(F.col("matched"), value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_first_per_group(
    documents: DataFrame, per: str, order: str, values: Mapping[str, Column]
) -> DataFrame:
    """Update only the first row for each non-null value of ``per``, ordered by the unique column ``order``."""
    first_per_group = (
        documents.filter(F.col(per).isNotNull())
        .groupBy(per)
        .agg(F.min(order).alias("_first"))
    )
    # Join on the unique order column rather than the group key to avoid skew from large groups.
    first_row_flags = first_per_group.select("_first", F.lit(True).alias("_is_first"))
    return update_where(
        join_on_key(documents, first_row_flags, order, "_first"),
        F.col("_is_first"),
        values,
    ).drop("_is_first")
