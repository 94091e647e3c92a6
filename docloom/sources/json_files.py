"""Lossless JSON export and import of typed collections."""

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docloom.sources.files import Folder

# Spark's default formats truncate timestamps to milliseconds.
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
FILE_FORMATS = ("lines", "array")
PART_BYTES = 128 << 20


def write_json_lines(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write one document per line to a new folder."""
    df.write.options(**_TIME_FORMATS, **(GZIP_OPTIONS if gzip else {})).json(path)


def write_json_arrays(
    df: DataFrame, path: str, key: str = "_id", rows_per_file: int = 1000
) -> None:
    """Write one JSON array of about ``rows_per_file`` documents per file, hash-partitioned by the unique ``key``."""
    num_files = max(1, math.ceil(df.count() / rows_per_file))
    documents = F.collect_list(F.to_json(F.struct(*df.columns), _TIME_FORMATS))
    json_array = F.concat(F.lit("["), F.array_join(documents, ",\n"), F.lit("]"))
    arrays_df = df.groupBy(F.pmod(F.xxhash64(key), F.lit(num_files))).agg(
        json_array.alias("array")
    )
    arrays_df.select("array").write.option("maxRecordsPerFile", 1).text(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, layout: str = "lines"
) -> DataFrame:
    """Read JSON files containing one document per line (``lines``) or one array of documents per file (``array``).

    A document that does not match the schema fails the job instead of being parsed as nulls.
    """
    if layout not in FILE_FORMATS:
        raise ValueError(f"form must be one of {FILE_FORMATS}, not {layout!r}")
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", multiLine=layout == "array", **_TIME_FORMATS)
        .json(path)
    )


def write_array_document(
    elements: DataFrame, field: str, folder: str, part_bytes: int = PART_BYTES
) -> None:
    """Write ``{field: [...]}`` to ``<field>.json`` from rows of ``position`` (1, 2, ...) and JSON text ``element``.

    Each task writes a contiguous range of about ``part_bytes``, and the part files are concatenated into one file.
    """
    target = Folder(elements.sparkSession, folder)
    file_name = f"{field}.json"
    header = f"{{{json.dumps(field)}:"
    count, size = elements.agg(F.count("*"), F.sum(F.octet_length("element"))).first()
    if count == 0:
        target.create_text(file_name, f"{header}null}}")
        return
    prefix = F.when(F.col("position") == 1, f"{header}[").otherwise("")
    suffix = F.when(F.col("position") == count, "]}").otherwise(",")
    sorted_df = elements.repartitionByRange(
        math.ceil(size / part_bytes), "position"
    ).sortWithinPartitions("position")
    target.create_from_lines(
        file_name, sorted_df.select(F.concat(prefix, "element", suffix))
    )
