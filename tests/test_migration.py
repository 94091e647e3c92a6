"""Tests for backup and restore jobs."""

import gzip
import json
from pathlib import Path

import pytest

from docloom.operators.compare import compare_rows
from docloom.plans import backups, backups_sql, restores, restores_sql
from docloom.sources import archives
from docloom.sources.dumps import read_backup_lines
from docloom.sources.store import Store
from docloom.sources.tables import create_small_df
from tests.support import plain_json as plain
from tests.support.compare import assert_same_rows, only, collect_rows
from tests.support.odd_tables import NEW_RUN
from tests.support.tables import run_duckdb_query

JOBS_WITH_SQL = {
    backups.collection_counts: backups_sql.COLLECTION_COUNTS,
    backups.backup_all_databases: backups_sql.APPLICATION_ARCHIVES,
    backups.backup_listed_databases: backups_sql.LISTED_ARCHIVES,
    backups.backup_restore_verify: backups_sql.LOSSLESS_MIGRATION,
    restores.restore_into_existing: restores_sql.RESTORE_OVER_OLDER,
}


def read_application_documents(data_dir):
    keyed_lines = plain.deduplicate_dump_lines(data_dir).items()
    return [
        dict(zip(restores.RESTORE_KEY, key)) | {"doc": line["doc"]}
        for key, line in keyed_lines
        if key[0] not in plain.SYSTEM_DATABASES
    ]


def archive(spark, folder, lines):
    rows = [(db, coll, line_id, doc) for line_id, (db, coll, doc) in enumerate(lines)]
    archives.write_database_archives(
        create_small_df(spark, rows, archives.LINE_SCHEMA), str(folder)
    )
    return str(folder)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(data_dir, JOBS_WITH_SQL[job])
    )


def test_backup_and_restore_preserve_document_text_and_earlier_runs(
    spark, odd_dir, tmp_path, out_dir
):
    backup_dir = tmp_path / "backups"
    backups.backup_all_databases(spark, odd_dir, backup_dir=str(backup_dir))
    backups.backup_listed_databases(
        spark, odd_dir, databases=["ads", "no such é/db"], backup_dir=str(backup_dir)
    )
    first_run, second_run = sorted(map(str, backup_dir.iterdir()))
    assert set(archives.list_archives(spark, second_run)) == {"ads", "no such é/db"}
    for db, path in archives.list_archives(spark, first_run).items():
        content = b"".join(
            gzip.decompress(part.read_bytes()) for part in Path(path).glob("*.json.gz")
        )
        assert {json.loads(line)["db"] for line in content.splitlines()} == {db}
    assert {
        row["status"]
        for row in collect_rows(
            restores.restore_backup(spark, first_run, out_dir=out_dir)
        )
    } == {"OK"}
    assert_same_rows(
        Store(spark, out_dir).read("documents"), read_application_documents(odd_dir)
    )


@pytest.mark.parametrize(
    "options",
    [{"mode": "some"}, {}, {"databases": None}, {"mode": "all", "run": "none"}],
)
def test_backup_rejects_unknown_mode_or_empty_selection(
    spark, odd_dir, out_dir, options
):
    with pytest.raises(ValueError):
        backups.backup_databases(spark, odd_dir, backup_dir=out_dir, **options)
    assert not Path(out_dir).exists()


def test_restore_keeps_valid_lines_and_logs_invalid_lines(
    spark, odd_dir, tmp_path, out_dir
):
    archives.write_database_archives(
        read_backup_lines(spark, odd_dir, NEW_RUN), str(tmp_path / "run")
    )
    result = restores.restore_backup(spark, str(tmp_path / "run"), out_dir=out_dir)
    summary = {row.db: row[1:] for row in result.collect()}
    assert summary["admin"] == (None, "Skipped", "SKIPPED")
    assert summary["Admin"] == (3, "No", "OK")
    assert summary["broken"] == (0, "Yes", "FAILED")
    assert_same_rows(
        Store(spark, out_dir).read("documents"), read_application_documents(odd_dir)
    )
    [log_dir] = Path(out_dir, "logs").iterdir()
    invalid_lines = [
        line
        for line in plain.lines(odd_dir)
        if line["id"] is None and line["db"] != "admin"
    ]
    assert_same_rows(
        spark.read.json(str(log_dir / "bad_lines")).select("line_id", "doc"),
        only(invalid_lines, "line_id", "doc"),
    )
    assert "broken | 0 | Yes | FAILED" in (log_dir / "summary.md").read_text()


def test_restore_continues_after_corrupt_archive(spark, tmp_path):
    run_dir = archive(
        spark,
        tmp_path / "run",
        [(db, "c", '{"_id":"1"}') for db in ("admin", "cut", "whole")],
    )
    # The truncated gzip file is synthetic test data.
    truncated_gzip = gzip.compress(
        b'{"db":"cut","coll":"c","line_id":9,"doc":"{\\"_id\\":\\"2\\"}"}\n' * 50
    )[:-20]
    Path(archives.list_archives(spark, run_dir)["cut"], "part-9.json.gz").write_bytes(
        truncated_gzip
    )
    summary = restores.restore_backup(spark, run_dir, skip_system=False).collect()
    assert summary == [
        ("admin", 1, "No", "OK"),
        ("cut", 0, "Yes", "FAILED"),
        ("whole", 1, "No", "OK"),
    ]


def test_restore_fails_without_archives(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError):
            restores.restore_backup(spark, str(folder))


@pytest.mark.parametrize(
    ("drop_existing", "expected"),
    [
        (False, {"a1": "old", "a2": "old", "a3": "new", "b1": "old"}),
        (True, {"a2": "new", "a3": "new", "b1": "old"}),
    ],
)
def test_restore_into_existing_target_is_idempotent(
    spark, tmp_path, out_dir, drop_existing, expected
):
    def write_backup(age, ids):
        return archive(
            spark,
            tmp_path / age,
            [("db", key[0], json.dumps({"_id": key, "age": age})) for key in ids],
        )

    old_backup = write_backup("old", ["a1", "a2", "b1"])
    new_backup = write_backup("new", ["a2", "a3"])
    for folder in (old_backup, new_backup, new_backup):
        restores.restore_backup(
            spark, folder, drop_existing=drop_existing, out_dir=out_dir
        )
    stored_rows = collect_rows(Store(spark, out_dir).read("documents"))
    assert sorted(
        (row["document_id"], json.loads(row["doc"])["age"]) for row in stored_rows
    ) == sorted(expected.items())


def test_compare_rows_is_sensitive_to_duplicates_nulls_and_array_order(spark):
    schema = "text string, numbers array<double>, nested struct<a: int>"
    common_row = ("x", [1.0], {"a": 1})
    mismatched_pairs = [
        ((None, None, None), ("", None, None)),
        (("a", [None, 1.0], None), ("a", [1.0, None], None)),
        (("b", [], None), ("b", None, None)),
        (("c", [0.0], None), ("c", [-0.0], None)),
        (("d", [], None), ("d", [], {})),
    ]
    original_rows, altered_rows = zip(*mismatched_pairs)
    source_rows = [common_row, common_row, *original_rows]
    target_rows = [common_row, *altered_rows]
    assert compare_rows(
        create_small_df(spark, source_rows, schema),
        create_small_df(spark, target_rows, schema),
    ).first() == (7, 6, 6, 5)
