"""Tests for order enrichment jobs."""

import json
from pathlib import Path

import pytest

from docloom.operators.enrichment import SQL_LOOKUPS
from docloom.operators.merge import MergeError
from docloom.plans import orders, orders_sql
from docloom.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.streams import run_with_restart
from tests.support.tables import run_duckdb_query, read_table_rows, write_tables

JOBS_WITH_SQL = {
    orders.enrich_orders_merge: orders_sql.ENRICHED_ORDERS,
    orders.enrich_new_orders_sql: orders_sql.NEW_ORDERS_ENRICHED,
    orders.orders_matching_products: orders_sql.MATCHING_PRODUCTS,
    orders.order_reference_audit: orders_sql.REFERENCE_AUDIT,
    orders.dependency_documents: orders_sql.DEPENDENCY_ENTRIES,
}


def elements(data_dir, table, *fields):
    rows = sorted(read_table_rows(data_dir, table), key=lambda row: row["_id"])
    return [{"value": row["value"] or dict.fromkeys(fields)} for row in rows]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(data_dir, JOBS_WITH_SQL[job])
    )


def test_enrichment_updates_only_filtered_orders_and_is_idempotent(
    spark, odd_dir, out_dir
):
    enriched_rows = run_duckdb_query(odd_dir, orders_sql.ENRICHED_ORDERS)
    unchanged_rows = [
        row for row in read_table_rows(odd_dir, "order_docs") if row["pk"] != 1
    ]
    partially_enriched_df = orders.enrich_orders_merge(
        spark, odd_dir, where="pk = 1", out_dir=out_dir
    )
    assert_same_rows(
        partially_enriched_df,
        unchanged_rows + [row for row in enriched_rows if row["pk"] == 1],
    )
    assert_same_rows(
        orders.enrich_orders_merge(spark, odd_dir, out_dir=out_dir), enriched_rows
    )


def test_merge_fails_on_unmatched_orders_and_leaves_target_unchanged(
    spark, odd_dir, out_dir
):
    rewrite_ids_step = (
        "enriched",
        "SELECT _id || '-new' AS _id, * EXCEPT (_id) FROM enriched",
    )
    initial_df = orders.enrich_orders_merge(
        spark, odd_dir, where="pk = 1", out_dir=out_dir
    )
    with pytest.raises(MergeError, match="match no target"):
        orders.enrich_new_orders_sql(
            spark, odd_dir, lookups=[*SQL_LOOKUPS, rewrite_ids_step], out_dir=out_dir
        )
    assert_same_rows(Store(spark, out_dir).read("orders"), initial_df)


def test_json_export(spark, data_dir):
    lookups = (
        (
            "products_v1",
            elements(data_dir, "products", "product_id", "description"),
            "product_id",
        ),
        (
            "warehouses_v1",
            elements(data_dir, "warehouses", "region", "warehouse"),
            "region",
        ),
    )
    expected = []
    for order in read_table_rows(data_dir, "order_docs"):
        value = order["value"] or {"product_id": None, "region": None}
        matches_by_lookup = {
            name: [
                candidate
                for candidate in candidates
                if value[join_key] is not None
                and candidate["value"][join_key] == value[join_key]
            ]
            for name, candidates, join_key in lookups
        }
        dependencies = {
            name: matches or None for name, matches in matches_by_lookup.items()
        }
        expected.append(
            {
                "order_id": order["_id"],
                "product_count": len(matches_by_lookup["products_v1"]),
                "warehouse_count": len(matches_by_lookup["warehouses_v1"]),
                "document": json.dumps(
                    {"__pk": order["pk"], "value": value, "dependencies": dependencies}
                ),
            }
        )
    result = orders.enrich_orders_json(spark, data_dir)
    assert_same_rows(result, expected, ["document"])
    assert result.first().document.startswith("{\n  ")


def test_streaming_enrichment_matches_reference_sql(spark, data_dir, tmp_path):
    result = run_with_restart(
        spark, orders.enrich_orders_stream, data_dir, "order_docs", tmp_path
    )
    assert_same_rows(result, run_duckdb_query(data_dir, orders_sql.ENRICHED_ORDERS))


def test_single_order_merge_writes_only_one_row(spark, odd_dir, out_dir):
    initial_df = orders.enrich_orders_merge(spark, odd_dir, out_dir=out_dir)
    merged_df = orders.enrich_orders_merge(
        spark, odd_dir, where=f"_id = '{initial_df.first()._id}'", out_dir=out_dir
    )
    assert (
        spark.read.parquet(
            *set(merged_df.inputFiles()) - set(initial_df.inputFiles())
        ).count()
        == 1
    )
    assert_same_rows(merged_df, initial_df)


def test_each_run_writes_one_valid_file_per_array_document_regardless_of_part_size(
    spark, odd_dir, tmp_path, out_dir
):
    source = write_tables(
        tmp_path, products=read_table_rows(odd_dir, "products"), warehouses=[]
    )
    for part_bytes in (400, 1 << 20):
        orders.dependency_documents(
            spark, source, part_bytes=part_bytes, out_dir=out_dir
        )
    expected = [
        {"products_v1": elements(source, "products", "product_id", "description")},
        {"warehouses_v1": None},
    ]
    assert [
        json.loads(path.read_text()) for path in sorted(Path(out_dir).glob("*/[!.]*"))
    ] == expected * 2
