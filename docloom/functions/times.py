"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Timezone-aware values are converted to UTC first."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def utc_now() -> Column:
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(19,6)")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    return timestamp + F.make_dt_interval(secs=F.lit(seconds))


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return F.floor(seconds_between(timestamp_literal(_EPOCH), timestamp)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    return add_seconds(timestamp_literal(_EPOCH), seconds.try_cast("decimal(18,6)"))


def hour_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
