"""Tests for the schemaless JSON jobs, compared with Python and SQL reference implementations."""

import copy
from collections import Counter

import pytest

from docloom.plans import json_queries, json_queries_sql, json_updates, json_updates_sql
from docloom.sources.store import Store
from tests.support import plain_json as plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_json import MISSING, Number, get_at_path
from tests.support.tables import run_duckdb_query

JOBS_WITH_SQL = {
    json_queries.find_orders: json_queries_sql.UNSHIPPED_ORDERS,
    json_queries.json_strict_types: json_queries_sql.STRICT_IMPRESSIONS,
    json_queries.json_path_presence: json_queries_sql.PATH_PRESENCE,
    json_updates.update_one_per_customer: json_updates_sql.FIRST_ORDERS_PAID,
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(data_dir, JOBS_WITH_SQL[job])
    )


def test_query_parameters_prevent_sql_injection(spark, odd_dir):
    assert json_queries.find_orders(
        spark, odd_dir, statuses=["NEW') OR ('1' = '1"], minimum=0
    ).isEmpty()


def test_lenient_extraction_matches_reference(spark, data_dir):
    def to_text(value):
        text = (
            plain.write(value)
            if isinstance(value, Number | bool)
            else plain.string(value)
        )
        return text if text is not None and len(text.encode()) <= 4000 else None

    def to_number(value):
        return (
            plain.number(value)
            if isinstance(value, Number)
            else plain.parse_numeric_string(value)
        )

    expected = [
        {
            "order_id": order_id,
            "order_number": to_text(get_at_path(order, "orderId")),
            "total": to_number(get_at_path(order, "total")),
            "city": to_text(get_at_path(order, "shipping", "address", "city")),
            "first_sku": to_text(get_at_path(order, "lines", 0, "sku")),
            "note": to_text(get_at_path(order, "note")),
        }
        for order_id, order in plain.collection(data_dir).items()
    ]
    assert_same_rows(json_queries.json_value_extract(spark, data_dir), expected)


def test_schema_profile_matches_reference(spark, data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        Number: "number",
        bool: "boolean",
        type(None): "null",
    }
    doc_counts, occurrences = Counter(), Counter()
    for (db, coll, _), line in plain.deduplicate_dump_lines(data_dir).items():
        typed_paths = [
            (db, coll, path, json_types[type(value)])
            for path, _, value in plain.walk(line["body"])
        ]
        occurrences.update(typed_paths)
        doc_counts.update(set(typed_paths))
    columns = ("db", "coll", "path", "json_type", "documents", "occurrences")
    expected = [
        dict(zip(columns, (*key, doc_counts[key], count)))
        for key, count in occurrences.items()
    ]
    assert_same_rows(json_queries.document_schema_profile(spark, data_dir), expected)


def test_merge_patch_matches_reference(spark, data_dir):
    def apply_patch(target, patch):
        if not isinstance(patch, dict):
            return patch
        members = target if isinstance(target, dict) else {}
        unchanged = {
            name: value for name, value in members.items() if name not in patch
        }
        return unchanged | {
            name: apply_patch(get_at_path(target, name), value)
            for name, value in patch.items()
            if value is not None
        }

    patches = plain.collection(data_dir, "order_patches")
    patched_orders = {
        key: apply_patch(order, patches.get(key, {}))
        for key, order in plain.collection(data_dir).items()
    }
    expected = [
        {
            "order_id": order_id,
            "patched": order_id in patches,
            **plain.fields(order, "status", "total", "city"),
            "paths": sorted(
                path for path, _, _ in plain.walk(order, enter_arrays=False)
            ),
            "document": plain.write(order),
        }
        for order_id, order in patched_orders.items()
    ]
    assert_same_rows(
        json_updates.json_merge_patch(spark, data_dir), expected, ["document"]
    )


def test_shallow_merge_stores_unmatched_patches_and_is_idempotent(
    spark, data_dir, out_dir
):
    patches = plain.collection(data_dir, "order_patches")
    merged_orders = {
        key: order | patches.get(key, {})
        for key, order in plain.collection(data_dir).items()
    }
    expected = [
        {
            "order_id": order_id,
            "merged": order_id in patches,
            **plain.fields(order, "status", "total", "city"),
            "members": sorted(order),
            "document": plain.write(order),
        }
        for order_id, order in merged_orders.items()
    ]
    for _ in range(2):
        assert_same_rows(
            json_updates.merge_into_orders(spark, data_dir, out_dir=out_dir),
            expected,
            ["document"],
        )
    unmatched_patches = collect_rows(Store(spark, out_dir).read("unmatched_patches"))
    assert {
        row["document_id"] for row in unmatched_patches
    } == patches.keys() - merged_orders.keys()


def test_conditional_update_changes_only_the_total(spark, data_dir):
    orders = plain.collection(data_dir)
    result = collect_rows(json_updates.update_orders_where(spark, data_dir))
    assert sorted(row["order_id"] for row in result) == sorted(orders)
    for row in result:
        old = orders[row["order_id"]]
        new = plain.parse(row["document"])
        total = plain.number(get_at_path(old, "total"))
        assert row["updated"] == (
            get_at_path(old, "status") == "NEW" and total is not None
        )
        assert row["total"] == plain.number(get_at_path(new, "total"))
        if row["updated"]:
            assert row["total"] == pytest.approx(total + 100, rel=1e-15)
            new["total"] = old["total"]
        assert plain.same(old, new)


def test_first_match_update_preserves_other_fields_and_is_idempotent(
    spark, odd_dir, out_dir
):
    json_updates.update_one_per_customer(spark, odd_dir, out_dir=out_dir)
    assert (
        json_updates.update_one_per_customer(spark, odd_dir, out_dir=out_dir)
        .filter("modified")
        .isEmpty()
    )
    orders = plain.collection(odd_dir)
    for row in collect_rows(Store(spark, out_dir).read("orders")):
        updated_fields = {"status": "paid"} if row["matched"] else {}
        assert plain.same(
            plain.parse(row["doc"]), orders[row["document_id"]] | updated_fields
        )


def test_reshape_matches_reference(spark, data_dir):
    expected = []
    for order_id, original in plain.collection(data_dir).items():
        order = {
            name: copy.deepcopy(value)
            for name, value in original.items()
            if name not in ("orderId", "note")
        }
        for line in (
            order["lines"] if isinstance(get_at_path(order, "lines"), list) else ()
        ):
            if get_at_path(line, "_id") is not MISSING:
                del line["_id"]
        parent = order
        for name in ("meta", "delivery"):
            if not isinstance(parent.get(name), dict):
                parent[name] = {}
            parent = parent[name]
        city = plain.fields(order, "city")["city"]
        parent["city"] = "unknown" if city is None else city
        paths = sorted({path for path, is_member, _ in plain.walk(order) if is_member})
        expected.append(
            {
                "order_id": order_id,
                "city": parent["city"],
                "paths": paths,
                "document": plain.write(order),
            }
        )
    assert_same_rows(
        json_updates.reshape_orders(spark, data_dir), expected, ["document"]
    )
