"""Readers for the raw backup lines of schemaless collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.operators.documents import deduplicate_documents
from docloom.sources.tables import read_table

EARLIER_RUN = "20240513_000000"
LATEST_RUN = "20240520_000000"
COLLECTION_KEY = ("db", "coll")

# Databases that hold the document store's internal state.
SYSTEM_DATABASES = ("admin", "local", "config")


def read_backup_lines(spark: SparkSession, data_dir: str, backup_run: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines").filter(
        F.col("backup_run") == backup_run
    )


def read_backup_documents(
    spark: SparkSession, data_dir: str, backup_run: str
) -> DataFrame:
    """Read the deduplicated documents of all collections in a backup run."""
    return deduplicate_documents(
        read_backup_lines(spark, data_dir, backup_run), COLLECTION_KEY
    )


def read_collection_lines(
    spark: SparkSession, data_dir: str, backup_run: str, db: str, coll: str
) -> DataFrame:
    return read_backup_lines(spark, data_dir, backup_run).filter(
        (F.col("db") == db) & (F.col("coll") == coll)
    )


def read_collection_documents(
    spark: SparkSession, data_dir: str, backup_run: str, db: str, coll: str
) -> DataFrame:
    """Read the deduplicated documents of one collection in a backup run."""
    return deduplicate_documents(
        read_collection_lines(spark, data_dir, backup_run, db, coll)
    )
