"""Row-level reconciliation of two tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType


def _digest(value: Column, data_type: DataType) -> Column:
    """Hash a value. Spark's built-in hash ignores nulls and the sign of zero, so both are encoded explicitly."""
    if isinstance(data_type, StructType):
        parts = [_digest(value[field.name], field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        parts = [
            F.transform(value, lambda element: _digest(element, data_type.elementType))
        ]
    elif isinstance(data_type, FloatType | DoubleType):
        parts = [value, F.when(value == 0, value.cast("string"))]
    else:
        parts = [value]
    return F.xxhash64(value.isNull(), *parts)


def _hash_rows(df: DataFrame, schema: StructType, is_source: bool) -> DataFrame:
    digest = F.xxhash64(*(_digest(df[field.name], field.dataType) for field in schema))
    return df.select(digest.alias("digest"), F.lit(is_source).alias("is_source"))


def compare_rows(source_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Return one row with both row counts and the number of missing and extra rows in the copy, counting duplicates.

    Only a 64-bit digest per distinct row is shuffled, regardless of row width.
    """
    source_count = F.col("in_source")
    copy_count = F.col("in_copy")
    return (
        _hash_rows(source_df, source_df.schema, True)
        .union(_hash_rows(copy_df, source_df.schema, False))
        .groupBy("digest")
        .agg(
            F.count_if("is_source").alias("in_source"),
            F.count_if(~F.col("is_source")).alias("in_copy"),
        )
        .agg(
            F.zeroifnull(F.sum(source_count)).alias("source_rows"),
            F.zeroifnull(F.sum(copy_count)).alias("copy_rows"),
            F.zeroifnull(F.sum(F.greatest(source_count - copy_count, F.lit(0)))).alias(
                "missing_rows"
            ),
            F.zeroifnull(F.sum(F.greatest(copy_count - source_count, F.lit(0)))).alias(
                "extra_rows"
            ),
        )
    )
