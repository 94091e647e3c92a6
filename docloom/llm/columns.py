"""Column expressions and small DataFrame transformations shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null bigint that sorts null ids last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))


def row_key(*extra_cols: str) -> Column:
    """Build a key that sorts by id and distinguishes rows with the same id but different text or ``extra_cols``."""
    key_parts = doc_id_sort_key().bitwiseXOR(-MAX_DOC_ID - 1), F.xxhash64(
        "doc_id", "text", F.lit(0), *extra_cols
    )
    return F.concat(*map(hex_digits, key_parts))


def hex_digits(bits: Column | str) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def deduplicate_by_key(docs: DataFrame, key_name: str, key: Column) -> DataFrame:
    """Keep one row per ``key``, added as column ``key_name``. A hash of the other columns picks it deterministically.

    Spark drops duplicates within each task before the shuffle, so a heavily duplicated key does not cause skew.
    """
    tiebreak_cols = (
        F.col(f"`{column.replace('`', '``')}`").cast("string")
        for column in docs.drop("text").columns
    )
    row_number_col = unique_column_name(docs, "copy")
    window = Window.partitionBy(key_name).orderBy(F.xxhash64(*tiebreak_cols))
    return (
        docs.withColumn(key_name, key)
        .withColumn(row_number_col, F.row_number().over(window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_offset(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    size_col: str,
) -> DataFrame:
    """Add ``offset``: the sum of ``size_col`` over the preceding rows with the same ``keys``, which must not be null.

    Rows are ordered by ``bucket_col`` and then by ``order_cols``. Each bucket is summed separately, starting from the
    total of the preceding buckets, so skewed keys are safe. ``df`` is scanned twice.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, bucket_col)
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    bucket_totals = df.groupBy(*keys, bucket_col).agg(F.sum(size_col).alias("total"))
    bucket_offsets = bucket_totals.select(
        *keys, bucket_col, F.sum("total").over(preceding_buckets).alias("offset")
    )
    offset = F.zeroifnull("offset") + F.zeroifnull(F.sum(size_col).over(preceding_rows))
    return df.join(bucket_offsets, [*keys, bucket_col]).withColumn("offset", offset)
