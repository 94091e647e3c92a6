"""Text tokenization for search."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and numbers, in order. Null input returns null.

    There is no stemming, stop-word removal or accent folding. Apostrophes and hyphens are treated as delimiters.
    """
    # List a-z first so that most characters skip the slower Unicode category lookup.
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z\p{L}\p{N}]++"), 0)
