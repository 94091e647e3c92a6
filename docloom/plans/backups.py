"""Jobs for migration sizing, backup and verification."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docloom.operators.compare import compare_rows
from docloom.operators.documents import validate_lines
from docloom.session import resolve_output_folder, run_concurrently
from docloom.sources import archives
from docloom.sources.dumps import (
    COLLECTION_KEY,
    LATEST_RUN,
    SYSTEM_DATABASES,
    read_backup_documents,
    read_backup_lines,
)
from docloom.sources.files import Folder
from docloom.sources.store import Store
from docloom.sources.tables import read_table, create_small_df

TYPED_TABLES = (
    "order_docs",
    "locations",
    "offer_events",
    "accounts",
    "transfers",
    "change_events",
    "movies",
)

log = logging.getLogger(__name__)


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, distinct documents and invalid lines per backup and collection, with document totals per database."""
    group_keys = ("backup_run", *COLLECTION_KEY)
    is_invalid = F.col("document_id").isNull()
    return (
        validate_lines(read_table(spark, data_dir, "dump_lines"))
        .groupBy(*group_keys, "document_id")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("line_count"),
            F.count("document_id").alias("documents"),
            F.sum(F.when(is_invalid, F.col("count")).otherwise(0)).alias("bad_lines"),
        )
        .withColumn(
            "db_documents",
            F.sum("documents").over(Window.partitionBy("backup_run", "db")),
        )
    )


def backup_databases(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str = "list",
    databases: Sequence[str] = (),
    excluded: Sequence[str] = SYSTEM_DATABASES,
    run: str = LATEST_RUN,
    backup_dir: str | None = None,
) -> DataFrame:
    """Write one archive per database to a new dated folder in ``backup_dir`` and return statistics for each.

    Mode ``list`` backs up the given ``databases``, including empty ones. Mode ``all`` backs up every non-empty
    database that is not in ``excluded``.
    """
    if mode not in ("list", "all"):
        raise ValueError(f"mode must be list or all, not {mode!r}")
    requested_dbs = list(dict.fromkeys(databases or ())) if mode == "list" else []
    is_selected = (
        F.col("db").isin(requested_dbs)
        if mode == "list"
        else ~F.col("db").isin(list(excluded))
    )
    valid_lines = validate_lines(
        read_backup_lines(spark, data_dir, run).filter(is_selected)
    ).filter("document_id IS NOT NULL")
    if not requested_dbs and valid_lines.isEmpty():
        raise ValueError("no database is selected for the backup")

    run_folder = (
        f"{resolve_output_folder(spark, backup_dir)}/{archives.generate_run_name()}"
    )
    archives.write_database_archives(
        read_backup_documents(spark, data_dir, run).filter(is_selected),
        run_folder,
        requested_dbs,
    )
    log.info("archives written to %s", run_folder)

    archive_paths = archives.list_archives(spark, run_folder)
    positions = [
        (name, position)
        for position, name in enumerate(requested_dbs or sorted(archive_paths), start=1)
    ]
    archive_stats = (
        archives.read_archives(spark, archive_paths.values())
        .groupBy("db")
        .agg(
            F.count_distinct("coll").alias("collections"),
            F.count("*").alias("documents"),
            F.sum(F.octet_length("doc")).alias("document_bytes"),
        )
    )
    return (
        create_small_df(spark, positions, "db string, position int")
        .join(archive_stats, "db", "left")
        .fillna(0)
    )


def backup_all_databases(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded: Sequence[str] = SYSTEM_DATABASES,
    backup_dir: str | None = None,
) -> DataFrame:
    """Back up every application database."""
    return backup_databases(
        spark, data_dir, mode="all", excluded=excluded, backup_dir=backup_dir
    )


def backup_listed_databases(
    spark: SparkSession,
    data_dir: str,
    *,
    databases: Sequence[str] = ("shop", "admin", "cinema", "retired"),
    backup_dir: str | None = None,
) -> DataFrame:
    """Back up only the listed databases."""
    return backup_databases(
        spark, data_dir, databases=databases, backup_dir=backup_dir
    ).drop("document_bytes")


def backup_restore_verify(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = TYPED_TABLES,
    out_dir: str | None = None,
) -> DataFrame:
    """Back up typed tables to gzip JSON archives, restore them into a new store and reconcile them with the source.

    The archives, the ``restored`` store and ``summary.json`` are written to a new dated folder in ``out_dir``.
    """
    run_folder = (
        f"{resolve_output_folder(spark, out_dir)}/{archives.generate_run_name()}"
    )
    with Store(spark, f"{run_folder}/restored").publish() as draft:

        def migrate_table(table_name: str) -> tuple:
            source = read_table(spark, data_dir, table_name)
            archives.write_table_archive(source, run_folder, table_name)
            restored = draft.replace(
                table_name, archives.read_table_archive(spark, run_folder, table_name)
            )
            return table_name, *compare_rows(source, restored).first()

        results = run_concurrently(spark, migrate_table, tables)
    schema = "table_name string, source_rows bigint, restored_rows bigint, missing_rows bigint, extra_rows bigint"
    summary = create_small_df(spark, results, schema)
    records = [dict(zip(summary.columns, result)) for result in results]
    Folder(spark, run_folder).create_text("summary.json", json.dumps(records, indent=2))
    return summary
