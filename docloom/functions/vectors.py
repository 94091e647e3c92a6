"""Validation, comparison and serialization of vectors stored as numeric arrays."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Embedding dimension of the movie and search request vectors.
DIMENSIONS = 384
_FLAT_ARRAY = r"""^\s*+\[[^\[\]"']*+\]\s*+\z"""


def parse_vector(text: Column, element_type: str = "double") -> Column:
    """Parse a JSON array of numbers into a vector. Any other input returns null instead of raising."""
    parsed = F.from_json(
        text, f"array<{element_type}>", {"allowNonNumericNumbers": "false"}
    )
    return F.when(text.rlike(_FLAT_ARRAY), parsed)


def vector_text(vector: Column) -> Column:
    """Serialize a vector to a JSON array that round-trips exactly. JSON has no NaN or infinity, so they become null."""
    return F.regexp_replace(F.to_json(vector), '"[^"]*"', "null")


def verdict(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Validate a vector for cosine search: ``ok``, ``missing``, ``wrong_length``, ``bad_value`` or ``zero``."""
    max_abs = _max_abs(vector)
    return (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) != dimensions, "wrong_length")
        .when(_has_null(vector) | ~(max_abs < math.inf), "bad_value")
        .when(max_abs == 0, "zero")
        .otherwise("ok")
    )


def is_valid_vector(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Check whether ``verdict`` is ``ok`` in fewer passes, since only positive, finite numbers have a finite log."""
    is_finite_nonzero = F.ln(_max_abs(vector)) < math.inf
    return (
        (F.size(vector) == dimensions) & is_finite_nonzero & ~_has_null(vector)
    ).eqNullSafe(True)


def _max_abs(vector: Column) -> Column:
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def _has_null(vector: Column) -> Column:
    """Check for null elements, which make ``array_contains`` return null instead of false for an absent value.

    The search value is cast to float to avoid upcasting a float vector to doubles.
    """
    return F.array_contains(vector, F.lit(math.inf).cast("float")).isNull()


def norm(vector: Column) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of the vector's exact values, as a compact key for grouping duplicates."""
    hashes = [F.hex(F.xxhash64(F.lit(seed), vector)) for seed in (1, 2)]
    return F.when(vector.isNotNull(), F.concat_ws("-", *hashes))
