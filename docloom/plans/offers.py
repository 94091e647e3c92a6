"""Jobs that measure the reach of advertising offers from impression events.

Events are joined to offers on id, widget and country, and filtered to the range from the offer's start to ``bound``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions.times import timestamp_literal
from docloom.operators import rollup
from docloom.operators.rollup import (
    DAY,
    LABEL_COLUMNS,
    OFFER_KEY,
    OFFER_RANGE_COLUMNS,
    TIME_SPAN_COLUMNS,
    WEIGHT_COLUMNS,
)
from docloom.operators.stages import patch_fields, run_sql_stage
from docloom.session import materialize
from docloom.sources.store import Store
from docloom.sources.tables import read_table, stream_table
from docloom.streaming.offers import maintain_offer_summary
from docloom.streaming.runner import await_queries

DEFAULT_CUTOFF = datetime(2024, 6, 6)
# 2^14 HyperLogLog registers keep the distinct count error within about 1%.
SKETCH_BITS = 14

# SQL version of the summary over events joined to offers, for teams that maintain their metrics in SQL.
SUMMARY_STATEMENT = """
    WITH devices AS (
        SELECT struct(offer_id, widget_type, target_country) AS _id, avg(weight) AS weight,
               min(event_time) AS first_seen, max(event_time) AS last_seen
        FROM events WHERE event_time >= range_from_time AND event_time < :bound
        GROUP BY offer_id, widget_type, target_country, ifa
    )
    SELECT _id, :bound - INTERVAL 1 DAY AS agg_date, min(first_seen) AS min_time, max(last_seen) AS max_time,
           sum(weight) AS reach, avg(weight) AS avg_event_weight, max(weight) AS max_event_weight
    FROM devices GROUP BY _id
"""


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "offer_events"), read_table(
        spark, data_dir, "offers"
    )


def _read_matched_events(
    spark: SparkSession, data_dir: str, bound: datetime | None
) -> DataFrame:
    return rollup.match_events_to_offers(*_read_inputs(spark, data_dir), bound)


def offer_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    bound: datetime = DEFAULT_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Store each offer document with its metrics up to ``bound``, and return them as flat rows."""
    labels = rollup.get_offer_labels(*_read_inputs(spark, data_dir), bound)
    summary = rollup.summarize(_read_matched_events(spark, data_dir, bound)).join(
        labels, list(OFFER_KEY)
    )
    stored = Store(spark, out_dir).save(
        "offers", rollup.to_offer_documents(summary, timestamp_literal(bound - DAY))
    )
    return rollup.flatten_offer_documents(stored).select(
        *OFFER_KEY,
        *OFFER_RANGE_COLUMNS,
        "agg_date",
        *TIME_SPAN_COLUMNS,
        *WEIGHT_COLUMNS,
        *LABEL_COLUMNS,
    )


def offer_summary_own_range(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Like ``offer_summary``, but use each offer's ``range_to_time`` as its cutoff."""
    summary = rollup.summarize(
        _read_matched_events(spark, data_dir, None), OFFER_KEY + OFFER_RANGE_COLUMNS
    )
    stored = Store(spark, out_dir).save(
        "offers", rollup.to_offer_documents(summary, F.col("range_to_time") - DAY)
    )
    return rollup.flatten_offer_documents(stored).select(
        *OFFER_KEY, *TIME_SPAN_COLUMNS, "events", "devices", *WEIGHT_COLUMNS
    )


def offer_summary_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    bound: datetime = DEFAULT_CUTOFF,
    statement: str = SUMMARY_STATEMENT,
) -> DataFrame:
    """Patch each offer document with metrics computed by a caller-supplied SQL statement.

    The statement reads ``events``, may use ``:bound``, and returns one row per offer ``_id``.
    """
    events, offers = _read_inputs(spark, data_dir)
    metrics = run_sql_stage(
        rollup.join_offers(events, offers),
        statement,
        "events",
        binds={"bound": timestamp_literal(bound)},
    )
    patch = {"replacement": F.array(F.struct(*metrics.drop("_id").columns))}
    return patch_fields(offers.join(metrics, "_id"), patch).select(
        *offers.columns, *patch
    )


def offer_device_rollup(
    spark: SparkSession, data_dir: str, *, bound: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Aggregate the time span and weights per offer and device, the first aggregation level of the summary."""
    return rollup.aggregate_by_device(
        _read_matched_events(spark, data_dir, bound), labels=["offer_group_id"]
    ).drop("weighted_events")


def offer_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_bound: datetime = DEFAULT_CUTOFF - 6 * DAY,
    last_bound: datetime = DEFAULT_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the summary for each daily cutoff from ``first_bound`` to ``last_bound``, preserving other partitions."""
    num_days = (last_bound - first_bound) // DAY + 1
    if num_days < 1:
        raise ValueError("last_bound lies before first_bound")
    summaries = rollup.summarize_daily(
        *_read_inputs(spark, data_dir), first_bound, num_days
    )
    partition_dates = [
        (first_bound + (day - 1) * DAY).date().isoformat() for day in range(num_days)
    ]
    with Store(spark, out_dir).publish() as draft:
        daily_summary = summaries.select(
            "agg_date", *OFFER_KEY, *TIME_SPAN_COLUMNS, *WEIGHT_COLUMNS
        )
        draft.replace_partitions(
            "daily_summary",
            daily_summary,
            F.col("agg_date").cast("date"),
            clear=partition_dates,
        )
    return draft.read("daily_summary")


def offer_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    bound: datetime = DEFAULT_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored summary to ``bound`` and label each offer as inserted, updated or unchanged.

    An empty store is seeded with the previous day's summary. Only offers whose event count changed are recomputed.
    Comparing counts, rather than checking only the last day, also detects late-arriving events.
    """
    store = Store(spark, out_dir)
    events, offers = _read_inputs(spark, data_dir)
    previous_summary = store.seed(
        "summary",
        rollup.summarize(rollup.match_events_to_offers(events, offers, bound - DAY)),
    )
    event_counts = (
        rollup.match_events_to_offers(events, offers, bound)
        .groupBy(*OFFER_KEY, *OFFER_RANGE_COLUMNS)
        .count()
    )
    changed_offers = (
        event_counts.withColumnRenamed("count", "events")
        .join(previous_summary, [*OFFER_KEY, "events"], "anti")
        .select(F.struct(*OFFER_KEY).alias("_id"), *OFFER_RANGE_COLUMNS)
    )
    with store.publish() as draft:
        if bound.isoformat() < draft.notes.get("bound", ""):
            raise ValueError(
                f"the stored summary already reaches {draft.notes['bound']}"
            )
        draft.upsert(
            "summary",
            rollup.summarize(
                rollup.match_events_to_offers(
                    events, materialize(changed_offers), bound
                )
            ),
            OFFER_KEY,
        )
        draft.notes["bound"] = bound.isoformat()
    previous_count = F.col("events_before")
    action = (
        F.when(previous_count.isNull(), "inserted")
        .when(previous_count != F.col("events"), "updated")
        .otherwise("unchanged")
    )
    return (
        draft.read("summary")
        .join(
            previous_summary.select(*OFFER_KEY, F.col("events").alias("events_before")),
            list(OFFER_KEY),
            "left",
        )
        .select(*OFFER_KEY, action.alias("action"), *WEIGHT_COLUMNS)
    )


def offer_summary_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    bound: datetime = DEFAULT_CUTOFF,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a stored summary from the event stream, with no limit on event lateness."""
    store = Store(spark, out_dir)
    events = stream_table(spark, data_dir, "offer_events")
    await_queries(
        maintain_offer_summary(
            events, read_table(spark, data_dir, "offers"), bound, store, every
        )
    )
    return store.read("summary").select(*OFFER_KEY, *TIME_SPAN_COLUMNS, *WEIGHT_COLUMNS)


def offer_unmatched_events(
    spark: SparkSession, data_dir: str, *, bound: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the count and total weight of events excluded from the summary, by offer and reason."""
    event_time = F.col("event_time")
    range_start = F.col("range_from_time")
    reason = (
        F.when(F.col("has_offer").isNull(), "no_offer")
        .when(event_time.isNull() | range_start.isNull(), "no_time")
        .when(event_time < range_start, "before_range")
        .when(event_time >= timestamp_literal(bound), "after_bound")
    )
    return (
        rollup.join_offers(*_read_inputs(spark, data_dir), how="left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy(*OFFER_KEY, "reason")
        .agg(F.count("*").alias("events"), F.sum("weight").alias("total_weight"))
    )


def offer_devices_approx(
    spark: SparkSession, data_dir: str, *, bound: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate distinct device counts per placement and per offer across all its placements.

    Only HyperLogLog sketches are shuffled. Offer-level counts merge the placement sketches to avoid rescanning events.
    """
    # Hash the device ids because HLL sketches ignore empty strings.
    device_hash = F.when(F.col("ifa").isNotNull(), F.xxhash64("ifa"))
    placements = (
        _read_matched_events(spark, data_dir, bound)
        .groupBy(*OFFER_KEY)
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(device_hash, SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        placements.groupingSets([OFFER_KEY, ["offer_id"]], *OFFER_KEY)
        .agg(
            F.when(F.grouping("widget_type") == 1, "offer")
            .otherwise("placement")
            .alias("level"),
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        )
        .select("level", *OFFER_KEY, "events", "devices")
    )
