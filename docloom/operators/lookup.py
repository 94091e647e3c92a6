"""Skew-tolerant joins between document collections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "_lookup_key"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def join_on_key(
    documents: DataFrame,
    foreign: DataFrame,
    local_key: Column | str,
    foreign_key: str,
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Join on a single key and add the remaining columns of ``foreign``.

    The join always uses null-safe equality, and null keys are filtered out of ``foreign`` when they must not match.
    This gives each side its own shuffle and keeps downstream steps independent of the join's partitioning, which
    adaptive query execution requires to split a skewed key. A plain ``=`` join next to an aggregation on the same key
    is never split. Spark still broadcasts ``foreign`` when its measured size is small enough.
    """
    keyed_df = foreign.withColumnRenamed(foreign_key, _KEY)
    if not null_matches:
        keyed_df = keyed_df.filter(F.col(_KEY).isNotNull())
    return documents.join(
        keyed_df, _to_column(local_key).eqNullSafe(F.col(_KEY)), how
    ).drop(_KEY)


def collect_ordered_list(element: Column, order: Column | str) -> Column:
    """Aggregate a group's elements into an array sorted by ``order``, keeping duplicates."""
    pairs = F.collect_list(
        F.struct(_to_column(order).alias("order"), element.alias("element"))
    )
    return F.sort_array(pairs).getField("element")


def lookup(
    documents: DataFrame,
    foreign: DataFrame,
    local_key: Column | str,
    foreign_key: Column | str,
    name: str,
    element: Column | None = None,
    *,
    order: Column | str = "_id",
    null_matches: bool = True,
    empty_as_null: bool = False,
) -> DataFrame:
    """Add an array column ``name`` containing the foreign documents that match each document's join key.

    ``element`` projects each match and defaults to the whole foreign document; filter ``foreign`` beforehand to add a
    condition. The defaults follow document semantics: null keys match, and no match yields an empty array. For SQL
    semantics, pass ``null_matches=False, empty_as_null=True``. One array is built per distinct key in ``documents``.
    """
    matches = collect_ordered_list(
        F.struct(*foreign.columns) if element is None else element, order
    )
    keys_df = documents.select(_to_column(local_key).alias(_KEY)).distinct()
    referenced_df = join_on_key(
        foreign, keys_df, foreign_key, _KEY, "semi", null_matches
    )
    matches_df = referenced_df.groupBy(_to_column(foreign_key).alias(_KEY)).agg(
        matches.alias("_matches")
    )
    result_col = (
        F.col("_matches") if empty_as_null else F.coalesce("_matches", F.array())
    )
    return (
        join_on_key(documents, matches_df, local_key, _KEY, "left", null_matches)
        .withColumn(name, result_col)
        .drop("_matches")
    )


def join_on_array_keys(
    documents: DataFrame, local_keys: Column, foreign: DataFrame, foreign_key: str
) -> DataFrame:
    """Inner join each document to every foreign row whose key is in its ``local_keys`` array.

    The array is exploded to allow an equi-join; joining on ``array_contains`` would compare every pair of rows.
    """
    exploded_df = documents.withColumn(
        foreign_key, F.explode(F.array_distinct(local_keys))
    )
    return join_on_key(exploded_df, foreign, foreign_key, foreign_key, "inner")


def lookup_any(
    documents: DataFrame,
    id_col: str,
    local_keys: Column,
    foreign: DataFrame,
    foreign_key: str,
    name: str,
) -> DataFrame:
    """Add an array column ``name`` of the foreign rows referenced by ``local_keys``, sorted by ``foreign_key``.

    Documents are identified by ``id_col``.
    """
    keys_df = documents.select(
        F.col(id_col).alias("_owner"), local_keys.alias("_listed")
    )
    candidates_df = foreign.select(
        foreign_key, F.struct(*foreign.columns).alias("_match")
    )
    matches_df = (
        join_on_array_keys(keys_df, F.col("_listed"), candidates_df, foreign_key)
        .groupBy(F.col("_owner").alias(id_col))
        .agg(collect_ordered_list(F.col("_match"), foreign_key).alias(name))
    )
    return documents.join(matches_df, id_col, "left").withColumn(
        name, F.coalesce(name, F.array())
    )
