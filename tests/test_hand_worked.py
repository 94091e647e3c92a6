"""Small tests with hand-computed results, for jobs that are otherwise only checked against reference SQL."""

import json
import math
from datetime import datetime

import pytest

from docloom.plans import (
    json_queries,
    offers,
    orders,
    text_search,
    transfers,
    vector_search,
)
from tests.support.odd_tables import NEW_RUN
from tests.support.tables import write_tables
from tests.test_transfers import accounts, approved


def make_dump_lines(db: str, coll: str, *docs: dict) -> list[dict]:
    base_row = {"backup_run": NEW_RUN, "db": db, "coll": coll}
    return [
        base_row | {"line_id": i, "doc": json.dumps({"_id": str(i)} | doc)}
        for i, doc in enumerate(docs)
    ]


def collect_row_set(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def test_strict_types_do_not_coerce_values(spark, tmp_path):
    valid = {
        "offer": {"offerId": ""},
        "weight": 2,
        "time": {"$date": "2024-02-29T09:30:00.5Z"},
    }
    wrong_types = {
        "offer": {"offerId": 7},
        "weight": "1.5",
        "time": "2024-05-14T09:30:00Z",
    }
    invalid_values = {
        "offer": "A",
        "weight": True,
        "time": {"$date": "2023-02-29T00:00:00Z"},
    }
    source = write_tables(
        tmp_path,
        dump_lines=make_dump_lines(
            "ads", "impressions", valid, wrong_types, invalid_values
        ),
    )
    expected = {
        ("0", "", 2.0, datetime(2024, 2, 29, 9, 30, 0, 500000)),
        ("1", *[None] * 3),
        ("2", *[None] * 3),
    }
    assert collect_row_set(json_queries.json_strict_types(spark, source)) == expected


def test_path_presence_distinguishes_null_missing_and_empty(spark, tmp_path):
    docs = (
        {"note": "", "shipping": None},
        {"note": None, "shipping": {"address": {"zip": None}}},
        {"shipping": "post"},
    )
    source = write_tables(
        tmp_path, dump_lines=make_dump_lines("shop", "orders", *docs, {"Total": 1})
    )
    assert collect_row_set(json_queries.json_path_presence(spark, source)) == {
        ("customer", 4, 0, 0, 4),
        ("total", 4, 0, 0, 4),
        ("note", 4, 2, 1, 2),
        ("shipping", 4, 3, 1, 1),
        ("shipping.address", 4, 1, 0, 3),
        ("shipping.address.zip", 4, 1, 1, 3),
    }


def test_bm25_scores(spark, tmp_path):
    movies = [
        {"_id": key, "title": title}
        for key, title in zip("abcd", ["Sea sea wolf", "sea", "Red sky", "?"])
    ]
    request = {
        "request_id": 1,
        "kind": "text",
        "search_path": "title",
        "query_text": "SEA sea",
    }
    result = text_search.text_search_ranked(
        spark, write_tables(tmp_path, movies=movies, search_requests=[request])
    )
    # Three titles have tokens, with an average length of two; two of them contain the query term.
    idf = math.log(1 + 1.5 / 2.5)
    expected = [
        (1, 1, "b", pytest.approx(idf * 2.2 / 1.75)),
        (1, 2, "a", pytest.approx(idf * 4.4 / 3.65)),
    ]
    assert sorted(collect_row_set(result)) == expected


def test_hybrid_search_ranks_only_movies_matching_a_query_term(spark, tmp_path):
    plots = {
        "a": ("the sea", [3, 4]),
        "b": ("a Sea wolf", [0, 2]),
        "c": ("seas", [1, 0]),
        "d": ("sea", [0, 0]),
    }
    movies = [
        {"_id": key, "plot": plot, "plot_embedding": prefix + [0] * 382}
        for key, (plot, prefix) in plots.items()
    ]
    request = {
        "request_id": 1,
        "kind": "hybrid",
        "query_text": "sea wolf",
        "query_vector": str([5] + [0] * 383),
    }
    result = vector_search.hybrid_search(
        spark, write_tables(tmp_path, movies=movies, search_requests=[request])
    )
    assert sorted(collect_row_set(result)) == [
        (1, 1, "a", pytest.approx(0.6), 1, None),
        (1, 2, "b", 0, 2, None),
    ]


def test_statements_skip_rejected_transfers_and_credits_do_not_fund_debits(
    spark, tmp_path
):
    batch = [
        approved(1, "a", "b", 60),
        approved(2, "a", "b", 50),
        approved(3, "b", "a", 1),
        approved(4, "a", "a", 40),
    ]
    result = transfers.account_statements(
        spark, write_tables(tmp_path, accounts=accounts(a=100, b=0), transfers=batch)
    )
    assert collect_row_set(result.drop("created_at")) == {
        ("t0001", "debit", "a", -60, 100, 40),
        ("t0001", "credit", "b", 60, 0, 60),
        ("t0004", "debit", "a", -40, 40, 0),
        ("t0004", "credit", "a", 40, 0, 40),
    }


def test_unmatched_events_report_first_applicable_reason(spark, tmp_path):
    key = {"offer_id": "o", "widget_type": "w", "target_country": "NA"}
    start = datetime(2024, 6, 1)
    times = [
        start,
        None,
        datetime(2024, 5, 31),
        datetime(2024, 5, 31),
        datetime(2024, 6, 6),
    ]
    events = [
        {"_id": key, "event_time": time, "weight": time and 1.5} for time in times
    ]
    events.append({"_id": key | {"target_country": None}, "weight": 2.0})
    source = write_tables(
        tmp_path, offers=[{"_id": key, "range_from_time": start}], offer_events=events
    )
    assert collect_row_set(
        offers.offer_unmatched_events(spark, source).drop("offer_id", "widget_type")
    ) == {
        ("NA", "no_time", 1, None),
        ("NA", "before_range", 2, 3.0),
        ("NA", "after_bound", 1, 1.5),
        (None, "no_offer", 1, 2.0),
    }


def test_reference_audit_reports_missing_and_duplicate_keys(spark, tmp_path):
    order_values = [("one", "N"), ("two", "N"), ("two", "n"), (None, "N")]
    source = write_tables(
        tmp_path,
        order_docs=[
            {"_id": str(i), "value": value} for i, value in enumerate(order_values)
        ],
        products=[
            {"_id": str(i), "value": {"product_id": code}}
            for i, code in enumerate("one two two x".split())
        ],
        warehouses=[{"_id": key, "value": {"region": "N"}} for key in "ab"],
    )
    expected = {
        ("product", "two", 2, 2),
        ("product", None, 1, 0),
        ("region", "n", 1, 0),
    }
    assert collect_row_set(orders.order_reference_audit(spark, source)) == expected


@pytest.mark.parametrize(
    ("pattern", "expected"), [("^éclair", ["Éclair"]), ("^widget", ["WIDGET 2"])]
)
def test_pattern_is_case_insensitive_and_accent_sensitive(
    spark, tmp_path, pattern, expected
):
    products = [
        {"_id": name, "name": name}
        for name in ("Éclair", "eclair", "WIDGET 2", "wídget", "Widgét")
    ]
    source = write_tables(tmp_path, order_docs=[{"_id": "1"}], products=products)
    result = orders.orders_matching_products(spark, source, pattern=pattern).first()
    assert [product.name for product in result.matching_products] == expected
