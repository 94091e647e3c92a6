"""Two-stage aggregation of impression events, first by device and then by offer.

A device's weight is the mean of its event weights, and an offer's reach is the sum of its device weights. The first
stage groups by offer and device, which distributes large offers across all tasks; the second only has to combine
partial sums.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docloom.functions.times import timestamp_literal, seconds_between
from docloom.operators.lookup import join_on_key

OFFER_KEY = ("offer_id", "widget_type", "target_country")
OFFER_RANGE_COLUMNS = ("range_from_time", "range_to_time")
LABEL_COLUMNS = ("offer_group_id", "agency_id", "advertiser_id", "demand_deal_id")
TIME_SPAN_COLUMNS = ("min_time", "max_time")
WEIGHT_COLUMNS = ("reach", "avg_event_weight", "max_event_weight")
DAY = timedelta(days=1)


def join_offers(events: DataFrame, offers: DataFrame, how: str = "inner") -> DataFrame:
    """Flatten each event's ``_id`` and join its offer's time range and ``has_offer``. Null key fields never match."""
    valid_offers = offers.filter(
        " AND ".join(f"_id.{name} IS NOT NULL" for name in OFFER_KEY)
    )
    flat_events = events.select("_id.*", "*").drop("_id")
    return join_on_key(
        flat_events,
        valid_offers.withColumn("has_offer", F.lit(True)),
        F.struct(*OFFER_KEY),
        "_id",
        how,
    )


def match_events_to_offers(
    events: DataFrame, offers: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Return events from their offer's start up to, but excluding, ``cutoff`` (or the offer's end if None)."""
    end_time = F.col("range_to_time") if cutoff is None else timestamp_literal(cutoff)
    event_time = F.col("event_time")
    return join_offers(events, offers).filter(
        (event_time >= F.col("range_from_time")) & (event_time < end_time)
    )


def filter_by_offers(df: DataFrame, offers: DataFrame) -> DataFrame:
    """Keep the rows whose offer key appears in ``offers``."""
    offer_key = F.struct(*OFFER_KEY)
    return join_on_key(
        df,
        offers.select(*OFFER_KEY).distinct().select(offer_key.alias("offer")),
        offer_key,
        "offer",
        "semi",
    )


def _label_aggregates(labels: Sequence[str]) -> list[Column]:
    """Build one aggregate per label. Any non-null value is acceptable; ``min`` keeps the result deterministic."""
    return [F.min(name).alias(name) for name in labels]


def aggregate_by_device(
    matched_events: DataFrame,
    keys: Sequence[str] = OFFER_KEY,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events by ``keys`` and device. Events with a null device ID count as a single device."""
    return matched_events.groupBy(*keys, "ifa").agg(
        F.count("*").alias("events"),
        F.min("event_time").alias("min_time"),
        F.max("event_time").alias("max_time"),
        F.avg("weight").alias("avg_weight"),
        F.sum("weight").alias("total_weight"),
        F.count("weight").alias("weighted_events"),
        *_label_aggregates(labels),
    )


def device_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge multiple ``aggregate_by_device`` rows for the same device."""
    return [
        F.sum("events").alias("events"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        F.try_divide(F.sum("total_weight"), F.sum("weighted_events")).alias(
            "avg_weight"
        ),
        F.sum("total_weight").alias("total_weight"),
        F.sum("weighted_events").alias("weighted_events"),
    ]


def aggregate_by_offer(
    devices: DataFrame, keys: Sequence[str] = OFFER_KEY
) -> DataFrame:
    return devices.groupBy(*keys).agg(
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        F.sum("events").alias("events"),
        F.count("*").alias("devices"),
        F.sum("avg_weight").alias("reach"),
        F.avg("avg_weight").alias("avg_event_weight"),
        F.max("avg_weight").alias("max_event_weight"),
    )


def summarize(matched_events: DataFrame, keys: Sequence[str] = OFFER_KEY) -> DataFrame:
    """Aggregate events by device and then by offer."""
    return aggregate_by_offer(aggregate_by_device(matched_events, keys), keys)


def get_offer_labels(
    events: DataFrame, offers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each offer that has matched events, with its time range and ``LABEL_COLUMNS`` values from those events.

    Aggregating string columns directly would make Spark sort all events. Offers have few label combinations, so a
    hash aggregate finds these first, along with each one's latest event time, which determines whether any of its
    events match.
    """
    label_combinations = (
        events.filter(F.col("event_time") < timestamp_literal(cutoff))
        .groupBy(*(f"_id.{name}" for name in OFFER_KEY), *LABEL_COLUMNS)
        .agg(F.max("event_time").alias("event_time"))
        .select(F.struct(*OFFER_KEY).alias("_id"), "event_time", *LABEL_COLUMNS)
    )
    return (
        match_events_to_offers(label_combinations, offers, cutoff)
        .groupBy(*OFFER_KEY, *OFFER_RANGE_COLUMNS)
        .agg(*_label_aggregates(LABEL_COLUMNS))
    )


def summarize_daily(
    events: DataFrame, offers: DataFrame, first_cutoff: datetime, num_days: int
) -> DataFrame:
    """Compute cumulative summaries for ``num_days`` daily cutoffs in a single pass over the events.

    Each event is counted once, under the first cutoff that includes it. Running totals over at most ``num_days`` rows
    per device then give the device's metrics for every later cutoff.
    """
    elapsed_seconds = F.floor(
        seconds_between(timestamp_literal(first_cutoff), F.col("event_time"))
    )
    first_day = F.greatest(
        F.floor(elapsed_seconds / DAY.total_seconds()) + 1, F.lit(0)
    ).cast("int")
    matched_events = match_events_to_offers(
        events, offers, first_cutoff + (num_days - 1) * DAY
    ).withColumn("day", first_day)
    window = Window.partitionBy("ifa", *OFFER_KEY).orderBy("day")
    running_totals = aggregate_by_device(matched_events, [*OFFER_KEY, "day"]).select(
        *OFFER_KEY,
        F.sequence("day", F.lead("day", 1, num_days).over(window) - 1).alias("days"),
        F.sum("events").over(window).alias("events"),
        F.min("min_time").over(window).alias("min_time"),
        "max_time",
        F.try_divide(
            F.sum("total_weight").over(window), F.sum("weighted_events").over(window)
        ).alias("avg_weight"),
    )
    summaries = aggregate_by_offer(
        running_totals.withColumn("day", F.explode("days")), ["day", *OFFER_KEY]
    )
    return summaries.withColumn(
        "agg_date",
        timestamp_literal(first_cutoff - DAY) + F.make_dt_interval(F.col("day")),
    ).drop("day")


def to_offer_documents(summary: DataFrame, agg_date: Column) -> DataFrame:
    """Convert a summary to offer documents, nesting the metrics in a single-element ``replacement`` array."""
    metric_cols = [
        name
        for name in summary.columns
        if name not in (*OFFER_KEY, *OFFER_RANGE_COLUMNS)
    ]
    replacement = F.struct(
        F.struct(agg_date.alias("agg_date"), *OFFER_KEY).alias("_id"), *metric_cols
    )
    return summary.select(
        F.struct(*OFFER_KEY).alias("_id"),
        *OFFER_RANGE_COLUMNS,
        F.array(replacement).alias("replacement"),
    )


def flatten_offer_documents(documents: DataFrame) -> DataFrame:
    """Flatten the output of ``to_offer_documents``."""
    return (
        documents.select(*OFFER_RANGE_COLUMNS, F.inline("replacement"))
        .select("_id.*", "*")
        .drop("_id")
    )
