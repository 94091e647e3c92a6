"""Backup archives: folders of gzipped JSON Lines files that are written and read in parallel.

A run folder contains either one archive per schemaless database (``database=<name>.archive``) or one per typed table
(``<name>.table``, including its schema).
"""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from urllib.parse import quote, quote_plus, unquote, unquote_plus

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docloom.sources.files import Folder
from docloom.sources.json_files import GZIP_OPTIONS, read_json, write_json_lines

# Document text is stored as a JSON string, so it round-trips unchanged regardless of its content.
LINE_SCHEMA = "db string, coll string, line_id bigint, doc string"
READ_ERRORS = (PySparkException, Py4JJavaError)
_PREFIX = "database="
_SUFFIX = ".archive"
_TABLE_SUFFIX = ".table"
_SCHEMA_FILE = "_schema.json"


def generate_run_name() -> str:
    """Return the current UTC timestamp as a run name, with microsecond precision to avoid collisions."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")


def write_database_archives(
    lines: DataFrame, run_folder: str, required_databases: Iterable[str] = ()
) -> None:
    """Write one archive per database to a new folder in a single pass."""
    partition_col = F.concat(F.url_encode("db"), F.lit(_SUFFIX)).alias("database")
    archive_df = lines.select("db", "coll", "line_id", "doc", partition_col)
    archive_df.write.partitionBy("database").options(**GZIP_OPTIONS).json(run_folder)
    for name in set(required_databases) - set(
        list_archives(lines.sparkSession, run_folder)
    ):
        Folder(lines.sparkSession, run_folder).make(
            f"{_PREFIX}{quote(quote_plus(name))}{_SUFFIX}"
        )


def list_archives(spark: SparkSession, run_folder: str) -> dict[str, str]:
    """Map database names to archive paths. Names are URL-encoded twice: for the partition value, then by Spark."""
    return {
        unquote_plus(
            unquote(entry.removeprefix(_PREFIX).removesuffix(_SUFFIX))
        ): f"{run_folder}/{entry}"
        for entry in Folder(spark, run_folder).names()
        if entry.startswith(_PREFIX) and entry.endswith(_SUFFIX)
    }


def read_archives(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the lines of the given archives. Scanning a corrupt archive raises one of ``READ_ERRORS``."""
    return spark.read.schema(LINE_SCHEMA).json(list(paths), mode="FAILFAST")


def get_archive_error(spark: SparkSession, path: str) -> str | None:
    """Scan the entire archive and return the error message, or None if it is readable."""
    try:
        read_archives(spark, [path]).write.format("noop").mode("append").save()
    except READ_ERRORS as error:
        return " ".join(str(error).splitlines()[:2])
    return None


def write_table_archive(df: DataFrame, run_folder: str, name: str) -> None:
    path = f"{run_folder}/{name}{_TABLE_SUFFIX}"
    write_json_lines(df, path, gzip=True)
    Folder(df.sparkSession, path).create_text(_SCHEMA_FILE, df.schema.json())


def read_table_archive(spark: SparkSession, run_folder: str, name: str) -> DataFrame:
    """Read a table using its archived schema. The schema is written last, so an incomplete archive cannot be read."""
    path = f"{run_folder}/{name}{_TABLE_SUFFIX}"
    return read_json(
        spark,
        path,
        StructType.fromJson(json.loads(Folder(spark, path).read_text(_SCHEMA_FILE))),
    )
