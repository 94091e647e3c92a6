"""Jobs that restore schemaless collections into a store.

The store has one table, ``documents``, partitioned by collection. All databases are restored by the same few Spark
jobs and published atomically as one version, so an interrupted restore changes nothing and is safe to retry.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions import json_read
from docloom.functions.shop import order_fields
from docloom.functions.times import timestamp_literal
from docloom.operators import replay
from docloom.operators.documents import deduplicate_documents, validate_lines, with_body
from docloom.session import materialize, resolve_output_folder, run_concurrently
from docloom.sources import archives
from docloom.sources.change_feed import DOCUMENT_OPERATIONS, read_changes
from docloom.sources.dumps import (
    COLLECTION_KEY,
    EARLIER_RUN,
    LATEST_RUN,
    SYSTEM_DATABASES,
    read_backup_documents,
)
from docloom.sources.files import Folder
from docloom.sources.store import Store
from docloom.sources.tables import create_small_df

RESTORE_KEY = (*COLLECTION_KEY, "document_id")
FAILED = "FAILED"
# Maps each database status to its restore_errors value in the restore summary.
RESTORE_ERRORS = {"OK": "No", FAILED: "Yes", "SKIPPED": "Skipped"}


def _exclude_system_databases(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("db").isin(*SYSTEM_DATABASES))


def restore_documents(
    store: Store, documents: DataFrame, drop_existing: bool = False
) -> DataFrame:
    """Publish documents to the store and return all stored documents.

    With ``drop_existing``, collections present in the input are overwritten. Otherwise, documents whose id already
    exists in their collection are rejected.
    """
    incoming = documents.select(*RESTORE_KEY, "doc")
    partition_key = F.concat_ws("@", *map(F.url_encode, COLLECTION_KEY))
    with store.publish() as draft:
        if drop_existing or not draft.has("documents"):
            draft.replace_partitions("documents", incoming, partition_key)
        else:
            draft.append(
                "documents",
                incoming.join(draft.read("documents"), list(RESTORE_KEY), "anti"),
                partition_key,
            )
    return draft.read("documents")


def restore_backup(
    spark: SparkSession,
    backup_dir: str,
    *,
    drop_existing: bool = False,
    skip_system: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Restore the archives in a backup run folder and report each database as OK, FAILED or SKIPPED.

    A database fails if its archive is corrupt or contains invalid lines; in the latter case its valid lines are still
    restored. Other databases are unaffected. Invalid lines and the summary go to a dated folder in ``out_dir/logs``.
    """
    archive_paths = archives.list_archives(spark, backup_dir)
    if not archive_paths:
        raise FileNotFoundError(f"no archives in {backup_dir}")
    selected_paths = {
        db: path
        for db, path in archive_paths.items()
        if not (skip_system and db in SYSTEM_DATABASES)
    }
    store = Store(spark, out_dir)
    log_folder = Folder(spark, f"{store.path}/logs/{archives.generate_run_name()}")

    invalid_lines, archive_errors = _validate_archives(spark, selected_paths)
    invalid_lines.write.json(f"{log_folder.path}/bad_lines")
    lines = archives.read_archives(
        spark, (path for db, path in selected_paths.items() if db not in archive_errors)
    )
    stored = restore_documents(
        store, deduplicate_documents(lines, COLLECTION_KEY), drop_existing
    )

    counts = dict(stored.groupBy("db").count().collect())
    failed_dbs = {
        row.db for row in invalid_lines.select("db").distinct().collect()
    } | set(archive_errors)
    statuses = {
        db: (
            "SKIPPED"
            if db not in selected_paths
            else FAILED if db in failed_dbs else "OK"
        )
        for db in sorted(archive_paths)
    }
    summary = [
        (
            db,
            counts.get(db, 0) if db in selected_paths else None,
            RESTORE_ERRORS[status],
            status,
        )
        for db, status in statuses.items()
    ]
    log_folder.create_text("summary.md", _format_summary(summary, archive_errors))
    return create_small_df(
        spark,
        summary,
        "db string, documents bigint, restore_errors string, status string",
    )


def _validate_archives(
    spark: SparkSession, paths: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the invalid lines from readable archives and the errors for corrupt archives, keyed by database.

    All archives are read together. Only if that fails is each read individually to identify the corrupt ones.
    """

    def find_invalid_lines(skipped: Mapping[str, str]) -> DataFrame:
        lines = archives.read_archives(
            spark, (path for db, path in paths.items() if db not in skipped)
        )
        return materialize(
            validate_lines(lines).filter("document_id IS NULL").drop("document_id")
        )

    try:
        return find_invalid_lines({}), {}
    except archives.READ_ERRORS:
        archive_errors = {
            db: error
            for db, path in paths.items()
            if (error := archives.get_archive_error(spark, path))
        }
        return find_invalid_lines(archive_errors), archive_errors


def _format_summary(summary: list[tuple], archive_errors: Mapping[str, str]) -> str:
    table = [("db", "documents", "restore_errors", "status"), ("---",) * 4, *summary]
    rows = [
        " | ".join("" if cell is None else str(cell) for cell in row) for row in table
    ]
    notes = [
        f"The archive of {db} is damaged: {error}"
        for db, error in archive_errors.items()
    ]
    return "\n".join([*rows, "", *notes])


def restore_into_existing(
    spark: SparkSession,
    data_dir: str,
    *,
    old_run: str = EARLIER_RUN,
    new_run: str = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Restore an older backup, then a newer one over it, and compare the results with and without ``drop_existing``.

    The two target stores are ``kept`` and ``dropped`` in ``out_dir``.
    """
    folder = resolve_output_folder(spark, out_dir)
    old_backup, new_backup = run_concurrently(
        spark,
        lambda run: materialize(
            _exclude_system_databases(read_backup_documents(spark, data_dir, run))
        ),
        (old_run, new_run),
    )

    def restore_and_report(drop_existing: bool) -> DataFrame:
        store = Store(spark, f"{folder}/dropped" if drop_existing else f"{folder}/kept")
        before = (
            store.read("documents")
            if store.current().has("documents")
            else restore_documents(store, old_backup)
        )
        return _build_restore_report(
            before,
            new_backup,
            restore_documents(store, new_backup, drop_existing),
            drop_existing,
        )

    append_report, overwrite_report = run_concurrently(
        spark, restore_and_report, (False, True)
    )
    return append_report.union(overwrite_report)


def _build_restore_report(
    before: DataFrame, incoming: DataFrame, after: DataFrame, drop_existing: bool
) -> DataFrame:
    stages = {
        "documents_before": before,
        "incoming": incoming,
        "documents_after": after,
    }
    tagged_before, tagged_incoming, tagged_after = (
        df.select(*COLLECTION_KEY, F.lit(name).alias("stage"))
        for name, df in stages.items()
    )
    counts = [F.count_if(F.col("stage") == name).alias(name) for name in stages]
    retained_count = F.when(
        F.lit(drop_existing) & (F.col("incoming") > 0), 0
    ).otherwise(F.col("documents_before"))
    inserted_count = F.col("documents_after") - retained_count
    return (
        tagged_before.union(tagged_incoming)
        .union(tagged_after)
        .groupBy(*COLLECTION_KEY)
        .agg(*counts)
        .select(
            F.lit(drop_existing).alias("drop_existing"),
            *COLLECTION_KEY,
            "documents_before",
            inserted_count.alias("inserted"),
            (F.col("incoming") - inserted_count).alias("rejected"),
            "documents_after",
        )
    )


def restore_point_in_time(
    spark: SparkSession,
    data_dir: str,
    *,
    run: str = LATEST_RUN,
    cutoff: datetime = datetime(2024, 6, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Restore all application collections to just before ``cutoff`` by replaying the change feed onto a backup."""
    changes = (
        _exclude_system_databases(read_changes(spark, data_dir))
        .filter(
            F.col("operation_type").isin(*DOCUMENT_OPERATIONS)
            & (F.col("cluster_time") < timestamp_literal(cutoff))
        )
        .dropna(subset=RESTORE_KEY)
    )
    backup = replay.init_replica(
        _exclude_system_databases(read_backup_documents(spark, data_dir, run)),
        RESTORE_KEY,
    )
    with Store(spark, out_dir).publish() as draft:
        restored = draft.replace(
            "restored",
            replay.get_live_documents(
                replay.apply_changes(backup, changes, RESTORE_KEY)
            ),
        )
        draft.replace(
            "summary", restored.groupBy("db").agg(F.count("*").alias("documents"))
        )
    body = F.col("body")
    return with_body(restored, "document").select(
        *RESTORE_KEY,
        *order_fields(body, "status"),
        json_read.member_names(body).alias("members"),
        "last_change_id",
        "document",
    )
