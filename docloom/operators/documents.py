"""Parse, validate and deduplicate raw JSON lines into documents.

A line is a valid document if its ``doc`` is exactly one JSON object with a string ``_id``. For duplicate ids within
a collection, the line with the lowest ``line_id`` is kept.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.functions import json_read
from docloom.operators.stages import with_computed


def with_untrusted(rows: DataFrame, name: str, text: str) -> DataFrame:
    """Parse column ``text`` into variant column ``name``, which is null unless the input is exactly one JSON value.

    Spark's parser ignores anything after the first value. Wrapping the text in an array that must end with a sentinel
    forces it to consume the whole input. The sentinel is random per call, so the input cannot spoof it.
    """
    sentinel = uuid.uuid4().hex
    wrapped = json_read.parse(F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')))
    is_single_value = F.try_variant_get(name, "$[1]", "string") == sentinel
    return rows.withColumn(name, wrapped).withColumn(
        name, F.when(is_single_value, json_read.get_path(F.col(name), "$[0]"))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``document_id`` and, for lines without one, a ``fault`` of ``malformed`` or ``no_id``."""
    parsed = F.col("_parsed")
    error_reason = F.when(json_read.members(parsed).isNull(), "malformed").otherwise(
        "no_id"
    )
    return (
        with_untrusted(lines, "_parsed", "doc")
        .transform(with_computed, "document_id", json_read.string_only(parsed, "$._id"))
        .withColumn("fault", F.when(F.col("document_id").isNull(), error_reason))
        .drop("_parsed")
    )


def deduplicate_documents(
    lines: DataFrame, collection_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document with ``collection_cols``, ``document_id``, ``line_id`` and the original ``doc``."""
    return (
        validate_lines(lines)
        .filter(F.col("document_id").isNotNull())
        .groupBy(*collection_cols, "document_id")
        .agg(F.min("line_id").alias("line_id"), F.min_by("doc", "line_id").alias("doc"))
    )


def with_body(documents: DataFrame, text: str = "doc") -> DataFrame:
    """Parse the JSON column ``text`` once per row and add the result as ``body``."""
    return with_computed(documents, "body", json_read.parse(text))
