"""Tests for offer rollup jobs."""

from datetime import datetime

import pytest

from docloom.plans import offers, offers_sql
from docloom.sources.store import Store
from tests.support.compare import assert_same_rows, only, collect_rows
from tests.support.streams import run_with_restart, simulate_crash_before_commit
from tests.support.tables import run_duckdb_query, write_tables

JOBS_WITH_SQL = {
    offers.offer_summary: offers_sql.SUMMARY,
    offers.offer_summary_own_range: offers_sql.SUMMARY_IN_OWN_RANGE,
    offers.offer_device_rollup: offers_sql.DEVICE_ROLLUP,
    offers.offer_summary_backfill: offers_sql.DAILY_SUMMARIES,
    offers.offer_summary_refresh: offers_sql.REFRESHED_SUMMARY,
    offers.offer_unmatched_events: offers_sql.UNMATCHED_EVENTS,
}
OFFER_KEY = {"offer_id": "spring", "widget_type": "tile", "target_country": "NA"}
OFFER = {
    "_id": OFFER_KEY,
    "range_from_time": datetime(2024, 6, 1),
    "range_to_time": datetime(2024, 6, 9),
}


def make_event(device, day, weight):
    return {
        "_id": OFFER_KEY | {"ifa": device},
        "event_time": datetime(2024, 6, day),
        "weight": weight,
    }


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(data_dir, JOBS_WITH_SQL[job])
    )


def test_stored_document_contains_mean_of_device_means(spark, tmp_path, out_dir):
    events = [
        make_event("a", 1, 1.0),
        make_event("a", 2, 3.0),
        make_event("b", 2, 8.0),
        make_event("b", 3, 100.0),
    ]
    source = write_tables(tmp_path, offers=[OFFER], offer_events=events)
    offers.offer_summary(spark, source, bound=datetime(2024, 6, 3), out_dir=out_dir)
    [document] = collect_rows(Store(spark, out_dir).read("offers"))
    [metrics] = document.pop("replacement")
    assert document == OFFER
    assert metrics["_id"] == {"agg_date": datetime(2024, 6, 2), **OFFER_KEY}
    assert (
        metrics["reach"],
        metrics["avg_event_weight"],
        metrics["max_event_weight"],
    ) == (10, 5, 8)


def test_sql_summary_patches_offers(spark, data_dir):
    def flatten_metrics(documents):
        for document in documents:
            [metrics] = document.pop("replacement")
            yield document | metrics

    result = collect_rows(offers.offer_summary_sql(spark, data_dir))
    assert_same_rows(
        flatten_metrics(result),
        flatten_metrics(run_duckdb_query(data_dir, offers_sql.PATCHED_OFFERS)),
    )


def test_backfill_overwrites_only_requested_dates_including_empty_ones(
    spark, tmp_path, out_dir
):
    initial_source = write_tables(
        tmp_path / "first", offers=[OFFER], offer_events=[make_event("a", 1, 1.0)]
    )
    corrected_source = write_tables(
        tmp_path / "corrected", offers=[OFFER], offer_events=[make_event("a", 3, 2.0)]
    )
    offers.offer_summary_backfill(spark, initial_source, out_dir=out_dir)
    bounds = {"first_bound": datetime(2024, 6, 3), "last_bound": datetime(2024, 6, 4)}
    stored_rows = collect_rows(
        offers.offer_summary_backfill(
            spark, corrected_source, out_dir=out_dir, **bounds
        )
    )
    assert sorted((row["agg_date"].day, row["reach"]) for row in stored_rows) == [
        (1, 1),
        (3, 2),
        (4, 1),
        (5, 1),
    ]


def test_refresh_is_idempotent_and_includes_late_events(spark, tmp_path, out_dir):
    def refresh():
        return only(
            offers.offer_summary_refresh(spark, source, out_dir=out_dir),
            "action",
            "reach",
        )

    source = write_tables(
        tmp_path, offers=[OFFER], offer_events=[make_event("a", 5, 1.0)]
    )
    assert refresh() == [{"action": "inserted", "reach": 1}]
    assert refresh() == [{"action": "unchanged", "reach": 1}]
    write_tables(source, offer_events=[make_event("a", 2, 5.0)])
    assert refresh() == [{"action": "updated", "reach": 3}]
    with pytest.raises(ValueError, match="already reaches"):
        offers.offer_summary_refresh(
            spark, source, bound=datetime(2024, 6, 3), out_dir=out_dir
        )


def test_streaming_summary_matches_reference_sql(spark, data_dir, tmp_path):
    result = run_with_restart(
        spark, offers.offer_summary_stream, data_dir, "offer_events", tmp_path
    )
    assert_same_rows(result, run_duckdb_query(data_dir, offers_sql.METRICS))


def test_stream_state_is_correct_after_batch_replay(spark, tmp_path, out_dir):
    source = write_tables(
        tmp_path / "source", offers=[OFFER], offer_events=[make_event("a", 2, 1.0)]
    )
    offers.offer_summary_stream(spark, source, out_dir=out_dir)
    write_tables(source, offer_events=[make_event("a", 1, 5.0)])
    result = offers.offer_summary_stream(
        spark, source, out_dir=simulate_crash_before_commit(out_dir, 0)
    )
    assert only(result, "reach") == [{"reach": 3}]


def test_approx_device_counts_are_within_tolerance(spark, data_dir):
    def get_counts_by_key(rows):
        return {tuple(row.values())[:-1]: row["devices"] for row in rows}

    approx_counts = get_counts_by_key(
        collect_rows(offers.offer_devices_approx(spark, data_dir))
    )
    assert approx_counts == pytest.approx(
        get_counts_by_key(run_duckdb_query(data_dir, offers_sql.EXACT_DEVICE_COUNTS)),
        rel=0.05,
    )
