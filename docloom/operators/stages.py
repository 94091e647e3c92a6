"""Pipeline stages for typed collections. Each takes a DataFrame first, so they can be chained with ``transform``.

Paths use dot notation. Stages built into Spark (``where``, ``select``, ``groupBy``, ``orderBy``, ``limit``) are not
wrapped.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def _field_type(parent_type: DataType | None, name: str) -> DataType | None:
    return (
        parent_type[name].dataType
        if isinstance(parent_type, StructType) and name in parent_type.names
        else None
    )


def _set_path(
    column: Column, data_type: DataType | None, path: Sequence[str], value: Column
) -> Column:
    if not path:
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            column,
            lambda element: _set_path(element, data_type.elementType, path, value),
        )
    fields = (
        {name: column[name] for name in data_type.names}
        if isinstance(data_type, StructType)
        else {}
    )
    fields[path[0]] = _set_path(
        column[path[0]], _field_type(data_type, path[0]), path[1:], value
    )
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def set_fields(documents: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Set fields, creating parents that are missing or null. A path through an array sets every element.

    All values are evaluated against the input document, before any field is updated.
    """
    temp_columns = {
        f"_value_{index}": value for index, value in enumerate(values.values())
    }
    result = documents.withColumns(temp_columns)
    for path, temp_name in zip(values, temp_columns):
        root, *subpath = path.split(".")
        result = result.withColumn(
            root,
            _set_path(
                F.col(root), _field_type(result.schema, root), subpath, F.col(temp_name)
            ),
        )
    return result.drop(*temp_columns)


def _drop_path(
    column: Column, data_type: DataType, path: Sequence[str]
) -> Column | None:
    """Return ``column`` without the field at ``path``, or None if no fields remain."""
    if not path or _is_only_path(data_type, path):
        return None
    if isinstance(data_type, ArrayType):
        return F.transform(
            column, lambda element: _drop_path(element, data_type.elementType, path)
        )
    child_type = _field_type(data_type, path[0])
    if child_type is None:
        return column
    child = _drop_path(column[path[0]], child_type, path[1:])
    return (
        column.dropFields(f"`{path[0]}`")
        if child is None
        else column.withField(f"`{path[0]}`", child)
    )


def _is_only_path(data_type: DataType, path: Sequence[str]) -> bool:
    if not path:
        return True
    if isinstance(data_type, ArrayType):
        return _is_only_path(data_type.elementType, path)
    return (
        isinstance(data_type, StructType)
        and data_type.names == [path[0]]
        and _is_only_path(data_type[0].dataType, path[1:])
    )


def unset_fields(documents: DataFrame, *paths: str) -> DataFrame:
    """Remove fields, including those nested in array elements.

    Missing fields are ignored. Empty structs cannot be stored, so removing a struct's last field drops the struct.
    """
    for path in paths:
        root, *subpath = path.split(".")
        if root in documents.columns:
            pruned = _drop_path(F.col(root), documents.schema[root].dataType, subpath)
            documents = (
                documents.drop(root)
                if pruned is None
                else documents.withColumn(root, pruned)
            )
    return documents


def patch_fields(documents: DataFrame, patch: Mapping[str, Any]) -> DataFrame:
    """Merge-patch typed documents: nested mappings are merged, ``None`` removes a field, and other values replace it."""

    def flatten(mapping: Mapping[str, Any], prefix: str):
        for name, value in mapping.items():
            if isinstance(value, Mapping):
                yield from flatten(value, f"{prefix}{name}.")
            else:
                yield f"{prefix}{name}", value

    changes = dict(flatten(patch, ""))
    patched = set_fields(
        documents,
        {path: F.lit(value) for path, value in changes.items() if value is not None},
    )
    return unset_fields(
        patched, *(path for path, value in changes.items() if value is None)
    )


def unwind(
    documents: DataFrame, path: str, keep_empty: bool = False, index: str | None = None
) -> DataFrame:
    """Explode the array at ``path`` into one row per element, replacing the array with the element.

    ``keep_empty`` keeps documents whose array is null or empty. ``index`` names an output column for the element's
    zero-based position.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = documents.select("*", explode(path).alias(index or "_index", "_element"))
    return set_fields(exploded, {path: F.col("_element")}).drop("_index", "_element")


def run_sql_stage(
    documents: DataFrame,
    statement: str,
    name: str = "input",
    collections: Mapping[str, DataFrame] | None = None,
    binds: Mapping[str, Any] | Sequence | None = None,
) -> DataFrame:
    """Run a Spark SQL query as a stage.

    The statement reads the previous stage as ``name`` and other collections by their keys in ``collections``. These
    names are scoped to the statement. ``binds`` supplies ``:named`` or ``?`` parameters, always bound as values.
    """
    tables = {**(collections or {}), name: documents}
    ctes = ", ".join(
        f"`{table}` AS (SELECT * FROM {{table_{i}}})" for i, table in enumerate(tables)
    )
    body = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    table_args = {f"table_{i}": df for i, df in enumerate(tables.values())}
    return documents.sparkSession.sql(
        f"WITH {ctes} SELECT * FROM (\n{body}\n)", args=binds, **table_args
    )


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column for an expensive expression, such as JSON parsing, that downstream filters use.

    The optimizer inlines an ordinary column's expression into every filter on it. It does not inline generator
    output, so the expression is evaluated once per row.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
