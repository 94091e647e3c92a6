"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from docloom.operators.text_index import TextIndex, extract_field_texts, build_postings
from docloom.operators.text_search import search
from docloom.plans import (
    changes,
    facilities,
    json_queries,
    json_updates,
    offers,
    orders,
    text_search,
    transfers,
)
from docloom.sources.store import Store
from docloom.sources.tables import read_table, create_small_df


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_event_scan_pushes_down_time_filter_and_prunes_columns(spark, odd_dir, plan):
    plan_text = plan(offers.offer_devices_approx(spark, odd_dir))
    assert re.search(r"PushedFilters: .*LessThan\(event_time", plan_text)
    assert "weight" not in plan_text and "agency_id" not in plan_text


def test_collection_filter_is_pushed_down_and_json_is_parsed_once_per_shuffle_side(
    spark, odd_dir, plan
):
    plan_text = plan(json_queries.find_orders(spark, odd_dir))
    assert re.search(
        r"PushedFilters: .*EqualTo\(db,shop\).*EqualTo\(coll,orders\)", plan_text
    )
    assert plan_text.count("parseJson") == 2


def test_postings_are_built_without_a_shuffle(spark, odd_dir, plan):
    assert "Exchange" not in plan(
        build_postings(
            extract_field_texts(
                read_table(spark, odd_dir, "movies"), ["title", "genres"]
            )
        )
    )


def test_search_terms_prune_stored_index_partitions(spark, odd_dir, out_dir, plan):
    text_search.text_index_build(spark, odd_dir, index_dir=out_dir)
    index = TextIndex.load(Store(spark, out_dir).current(), text_search.MOVIE_INDEX)
    requests_df = create_small_df(
        spark, [(1, "title", "robin hood", True)], text_search.SEARCH_SCHEMA
    )
    assert re.search(
        r"PartitionFilters: .*bucket#\d+ (= \d+|IN \(\d+,\d+\))",
        plan(search(index, requests_df)),
    )


@pytest.mark.parametrize(
    "job",
    [
        offers.offer_summary_sql,
        orders.enrich_orders_json,
        facilities.facility_plant_map,
        json_queries.document_schema_profile,
        json_updates.json_merge_patch,
        json_updates.reshape_orders,
        transfers.transfer_snapshot_check,
        changes.cdc_field_audit,
        text_search.fuzzy_term_expansion,
    ],
)
def test_job_avoids_python_udfs_and_nested_loop_or_cartesian_joins(
    spark, odd_dir, plan, job
):
    assert not re.search(
        "EvalPython|InArrow|InPandas|NestedLoop|Cartesian", plan(job(spark, odd_dir))
    )
