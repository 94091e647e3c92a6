"""Tests for backing up and restoring a collection with its search index definitions."""

import json
from pathlib import Path

from docloom import cli
from docloom.plans import embeddings_sql, indexes, text_search_sql, vector_search
from docloom.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.tables import run_duckdb_query, read_table_rows


def test_restore_rebuilds_indexes_unless_skipped(spark, data_dir, out_dir):
    movies = read_table_rows(data_dir, "movies")
    postings = run_duckdb_query(data_dir, text_search_sql.POSTINGS)
    valid_count = sum(
        row["verdict"] == "ok"
        for row in run_duckdb_query(data_dir, embeddings_sql.VECTOR_VALIDATION_RESULTS)
    )
    assert sorted(
        map(
            tuple,
            indexes.restore_search_indexes(spark, data_dir, out_dir=out_dir).collect(),
        )
    ) == [
        (False, "plot_vec_idx", "READY", len(movies), valid_count, valid_count),
        (
            False,
            "title_idx",
            "READY",
            len(movies),
            len({row["movie_id"] for row in postings}),
            len(postings),
        ),
        (True, "plot_vec_idx", "SKIPPED", len(movies), None, None),
        (True, "title_idx", "SKIPPED", len(movies), None, None),
    ]
    [run_dir] = Path(out_dir).iterdir()
    restored = Store(spark, str(run_dir / "indexed")).current()
    assert restored.notes["indexes"] == json.loads(
        (run_dir / "backup" / indexes.DEFINITIONS_FILE).read_text()
    )
    assert_same_rows(restored.read("movies"), movies)


def test_deferred_index_build_isolates_failures(
    spark, odd_dir, tmp_path, out_dir, caplog
):
    valid_index = vector_search.PLOT_INDEX_DEFINITION
    definitions = {
        "good": valid_index,
        "no_column": valid_index | {"path": "absent"},
        "no_kind": {"kind": "geo"},
    }
    indexes.backup_with_indexes(
        spark, odd_dir, str(tmp_path / "backup"), definitions=definitions
    )
    assert (
        cli.main(
            [
                "restore_with_indexes",
                str(tmp_path / "backup"),
                out_dir,
                "--skip-indexes",
            ],
            spark,
        )
        == 0
    )
    movie_files = Store(spark, out_dir).read("movies").inputFiles()
    assert cli.main(["build_restored_indexes", out_dir], spark) == 1
    summary = json.loads(max(Path(out_dir).glob("summary-*.json")).read_text())
    assert [entry["status"] for entry in summary] == [
        "READY",
        "FAILED",
        "FAILED",
    ] and "no_column" in caplog.text
    assert Store(spark, out_dir).read("movies").inputFiles() == movie_files
    assert not vector_search.search_stored_index(
        spark, odd_dir, out_dir, name="good"
    ).isEmpty()
