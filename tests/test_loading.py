"""Tests for loading JSON into collections."""

from pathlib import Path

import pytest

from docloom.plans import loading, loading_sql
from docloom.sources.archives import READ_ERRORS
from docloom.sources.json_files import write_json_arrays, write_json_lines
from docloom.sources.store import Store
from docloom.sources.tables import read_table
from tests.support import plain_json as plain
from tests.support.compare import assert_same_rows, only, collect_rows
from tests.support.plain_json import get_at_path
from tests.support.tables import run_duckdb_query, read_table_rows


def test_load_order_files_is_idempotent(spark, odd_dir, tmp_path, out_dir):
    for name in loading.ORDER_COLLECTIONS:
        write_json_lines(read_table(spark, odd_dir, name), str(tmp_path / name))
    for _ in range(2):
        counts = loading.load_order_files(spark, str(tmp_path), out_dir=out_dir)
    for name, doc_count, non_null_count in counts.collect():
        source_rows = read_table_rows(odd_dir, name)
        assert (doc_count, non_null_count) == (
            len(source_rows),
            sum(row["value"] is not None for row in source_rows),
        )
        assert_same_rows(Store(spark, out_dir).read(name), source_rows)


def test_movies_round_trip_through_json_lines_and_arrays(
    spark, odd_dir, tmp_path, out_dir
):
    movies = read_table(spark, odd_dir, "movies")
    write_json_lines(movies, str(tmp_path / "lines"))
    write_json_arrays(movies, str(tmp_path / "array"), rows_per_file=20)
    assert len(list(tmp_path.glob("array/part-*"))) > 1
    for file_format in ("lines", "array"):
        loading.load_movie_files(
            spark, str(tmp_path / file_format), form=file_format, out_dir=out_dir
        )
        assert_same_rows(
            Store(spark, out_dir).read("movies"), read_table_rows(odd_dir, "movies")
        )


def test_incomplete_or_malformed_input_is_not_committed(spark, tmp_path, out_dir):
    input_file = Path(tmp_path, "movies.json")
    input_file.write_text('{"_id":"1"}\n')
    with pytest.raises(loading.LoadError):
        loading.load_movie_files(spark, str(input_file), expected=2, out_dir=out_dir)
    # The non-numeric year is synthetic test data.
    input_file.write_text('{"_id":"1","year":"soon"}\n')
    with pytest.raises(READ_ERRORS):
        loading.load_movie_files(spark, str(input_file), out_dir=out_dir)
    assert Store(spark, out_dir).current().names() == []


def test_every_order_line_is_loaded_or_quarantined(spark, data_dir, out_dir):
    validation_results = run_duckdb_query(data_dir, loading_sql.LINE_VALIDATION_RESULTS)
    assert_same_rows(
        loading.load_json_orders(spark, data_dir, out_dir=out_dir), validation_results
    )
    rejected_ids = {
        row["line_id"] for row in validation_results if row["verdict"] != "loaded"
    }
    expected = only(
        (line for line in plain.lines(data_dir) if line["line_id"] in rejected_ids),
        "line_id",
        "doc",
    )
    assert_same_rows(
        Store(spark, out_dir).read("quarantine").select("line_id", "doc"), expected
    )


def test_order_intake_normalizes_requests_and_is_idempotent(spark, data_dir, out_dir):
    def to_text(value, default):
        return value.spelling if plain.number(value) else plain.string(value) or default

    expected = [
        {
            "request_id": request_id,
            "customer": to_text(
                get_at_path(request, "body", "customer"), "Demo Customer"
            ),
            "status": to_text(get_at_path(request, "body", "status"), "NEW"),
            "total": plain.number(get_at_path(request, "body", "total"))
            or plain.parse_numeric_string(get_at_path(request, "body", "total")),
        }
        for request_id, request in plain.collection(data_dir, "order_requests").items()
    ]
    orders = collect_rows(loading.order_intake(spark, data_dir, out_dir=out_dir))
    assert_same_rows(
        only(orders, "request_id", "customer", "status", "total"), expected
    )
    assert len(
        {
            row["order_number"]
            for row in orders
            if row["order_number"].startswith("ORD-")
        }
    ) == len(orders)
    assert_same_rows(loading.order_intake(spark, data_dir, out_dir=out_dir), orders)
