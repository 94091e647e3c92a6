"""Document-store semantics for typed values: object IDs, ID lists, array matching and regex matching."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_ID = r"^[0-9a-fA-F]{24}\z"


def try_object_id(text: Column) -> Column:
    """Normalize an object ID to lowercase, or return null if it is not exactly 24 hex digits."""
    return F.when(text.rlike(OBJECT_ID), F.lower(text))


def object_id(text: Column) -> Column:
    """Like ``try_object_id``, but malformed input fails the job. Null input returns null."""
    error = F.raise_error(F.concat(F.lit("malformed object id: "), text))
    return F.coalesce(try_object_id(text), F.when(text.isNotNull(), error))


def split_list(text: Column) -> Column:
    """Split a comma-separated string without trimming. Null returns ``[]``; an empty string returns ``['']``."""
    return F.coalesce(F.split(text, ","), F.array())


def is_in_list(expression: str, values: Collection[int | str]) -> Column:
    """Like ``isin``, but pass a long list to Spark as one SQL expression instead of one value at a time."""
    escape_table = {ord("\\"): "\\\\", ord("'"): "\\'"}
    literals = (
        f"'{value.translate(escape_table)}'" if isinstance(value, str) else str(value)
        for value in values
    )
    return (
        F.expr(f"{expression} IN ({', '.join(literals)})") if values else F.lit(False)
    )


def intersect_values(array: Column, values: Sequence) -> Column:
    """Return the sorted, distinct intersection of the array and ``values``."""
    return F.sort_array(F.array_intersect(array, F.lit(list(values))))


def has_any(array: Column, values: Sequence) -> Column:
    """Check whether the array contains any of ``values``. Null arrays and null elements never match."""
    return F.arrays_overlap(array, F.lit(list(values))).eqNullSafe(True)


def matches(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Check whether the text contains a regex match. Null text never matches. ``ignore_case`` is Unicode-aware."""
    return text.rlike(f"(?iu){pattern}" if ignore_case else pattern).eqNullSafe(True)
