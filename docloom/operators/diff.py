"""Snapshot-based change data capture for stores whose change log is unavailable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.functions import exact_json, json_read
from docloom.operators.stages import with_computed


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one insert, update or delete event per changed document, using the change feed's columns.

    Documents are compared as JSON values, so formatting differences are ignored. Snapshots cannot distinguish a
    replace from an update, so both are reported as updates.
    """
    joined_df = old_df.selectExpr(*key_cols, "doc AS before").join(
        new_df.selectExpr(*key_cols, "doc AS after"), list(key_cols), "full"
    )
    before, after, old_fields, new_fields = map(
        F.col, ("before", "after", "was", "now")
    )
    operation = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    is_update = operation == "update"
    field_diff = F.struct(
        F.map_filter(
            new_fields,
            lambda name, text: ~exact_json.json_equals(old_fields[name], text),
        ).alias("updated"),
        F.sort_array(
            F.array_except(F.map_keys(old_fields), F.map_keys(new_fields))
        ).alias("removed"),
    )
    new_values = F.transform_values(
        "difference.updated", lambda _, text: json_read.parse(text)
    )

    def serialize_fields(document: Column) -> Column:
        fields = json_read.members(exact_json.parse(F.when(is_update, document)))
        return F.transform_values(fields, lambda _, value: F.to_json(value))

    return (
        joined_df.filter(~before.eqNullSafe(after))
        .withColumns({"was": serialize_fields(before), "now": serialize_fields(after)})
        .transform(with_computed, "difference", field_diff)
        .filter(
            ~is_update
            | (F.size("difference.updated") + F.size("difference.removed") > 0)
        )
        .select(
            *key_cols,
            operation.alias("operation_type"),
            exact_json.write(new_values).alias("updated_fields"),
            F.col("difference.removed").alias("removed_fields"),
            F.when(before.isNull(), after).alias("full_document"),
            before.alias("full_document_before_change"),
        )
    )
