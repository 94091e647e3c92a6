"""Tests that documents with very long strings and arrays are processed without truncation."""

import json

import pytest

from docloom.plans import changes, json_queries, json_updates, text_search
from tests.support.odd_tables import NEW_RUN, OLD_RUN
from tests.support.tables import write_tables

NUM_LINES = 20_000


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    def make_order(last_quantity):
        lines = [{"_id": i, "sku": "s", "qty": 1e-9} for i in range(NUM_LINES - 1)] + [
            {"sku": "end", "qty": last_quantity}
        ]
        return json.dumps(
            {
                "_id": "1",
                "memo": '"quoted" \\ ' * 100_000,
                "lines": lines,
                "orderId": 1.5,
            }
        )

    rows = [
        {
            "line_id": i,
            "backup_run": run,
            "db": "shop",
            "coll": "orders",
            "doc": make_order(i),
        }
        for i, run in enumerate((OLD_RUN, NEW_RUN))
    ]
    words = [
        *(f"w{i % 50_000}" for i in range(200_000)),
        "x" * 100_000,
        "y" * 2000,
        "end",
    ]
    movie = {"_id": "1", "fullplot": " ".join(words)}
    return write_tables(
        tmp_path_factory.mktemp("large"), dump_lines=rows, movies=[movie]
    )


def test_extracts_field_after_large_escaped_string(spark, source):
    assert json_queries.json_value_extract(spark, source).first().order_number == "1.5"


def test_processes_all_elements_of_long_array(spark, source):
    profile = dict(
        json_queries.document_schema_profile(spark, source)
        .select("path", "occurrences")
        .collect()
    )
    assert (profile["lines[].sku"], profile["lines[]._id"]) == (
        NUM_LINES,
        NUM_LINES - 1,
    )
    assert "lines[]._id" not in json_updates.reshape_orders(spark, source).first().paths


def test_snapshot_diff_detects_change_in_last_array_element(spark, source):
    assert changes.snapshot_diff(spark, source).first().updated_fields == ["lines"]


@pytest.mark.parametrize("fuzzy", [False, True])
def test_search_matches_terms_at_end_of_long_text(spark, source, fuzzy):
    query = f"emd {'y' * 1999}" if fuzzy else f"end {'x' * 100_000}"
    assert (
        text_search.search_movies(
            spark, source, query, field="fullplot", match_all=True, fuzzy=fuzzy
        ).count()
        == 1
    )
