"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, 2010), using only built-in Spark functions.

Two signatures match at each position with probability equal to the generalised Jaccard similarity of their weighted
terms: the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.llm.columns import sanitize_text, words

NUM_SAMPLES = 32
_SAMPLE_DIGITS = 8


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return each row's ``keys`` and a ``fingerprint`` of its words, weighted by term frequency.

    A fingerprint has eight hex digits per sample. Identical texts have identical fingerprints, and text that is null
    or has no words yields all zeros. Keys may be null or duplicated: each input row produces one output row, and
    empty input produces empty output. Other columns are ignored.

    Terms are counted within each row and samples are aggregated map-side, so only signatures are shuffled.
    No shuffle is needed if the input is already partitioned by a subset of the keys.
    """
    tokenized = docs.select(
        *_alias_keys(keys),
        F.xxhash64("text").alias("digest"),
        F.sort_array(
            F.transform(words(sanitize_text()), lambda word: F.xxhash64(word))
        ).alias("terms"),
    )
    runs = tokenized.withColumn(
        "bounds",
        F.expr(
            "filter(sequence(0, size(terms)), i -> i IN (0, size(terms)) OR terms[i] != terms[i - 1])"
        ),
    )
    # A row's last boundary starts no run, so its term is null. It serves as a sentinel for counting duplicate rows.
    terms = runs.select(
        "*", F.posexplode_outer("bounds").alias("run", "start")
    ).selectExpr(
        *_names(keys),
        "digest",
        "get(terms, start) AS term",
        "ln(get(bounds, run + 1) - start) AS log_weight",
    )
    signatures = terms.groupBy(*_names(keys), "digest").agg(
        _fingerprint(samples).alias("fingerprint"),
        F.count_if(F.isnull("term")).alias("copies"),
    )
    return _select_fingerprints(
        signatures.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), keys
    )


def fingerprint_terms(
    terms: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Compute a ``fingerprint`` per key from rows with a ``term`` and a real-valued ``weight``, such as TF-IDF.

    Null terms and weights that are not finite and positive are ignored. A duplicated term uses its largest weight.
    """
    weight = F.col("weight").cast("double")
    weighted = terms.select(
        *_alias_keys(keys),
        F.xxhash64("term").alias("term"),
        F.when(F.isnotnull("term") & (weight < float("inf")), F.ln(weight)).alias(
            "log_weight"
        ),
    )
    return _select_fingerprints(
        weighted.groupBy(_names(keys)).agg(_fingerprint(samples).alias("fingerprint")),
        keys,
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, an unbiased estimate of their similarity."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_SAMPLE_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, _SAMPLE_DIGITS)
        == F.substring(right, pos, _SAMPLE_DIGITS),
    )
    return F.size(matches) / F.size(starts)


def _fingerprint(samples: int) -> Column:
    if samples < 1:
        raise ValueError("a fingerprint has at least one sample")
    min_hashes = F.array(
        *(F.zeroifnull(F.min(_weighted_minhash(sample))) for sample in range(samples))
    )
    digits = F.transform(
        min_hashes,
        lambda value: F.lpad(F.hex(value.bitwiseAND(0xFFFFFFFF)), _SAMPLE_DIGITS, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def _weighted_minhash(sample: int) -> Column:
    """Return a term's MinHash candidate for one sample: rank in the high 32 bits, term and step in the low 32.

    The random values depend only on the term and sample index, which keeps sampling consistent across documents.
    """
    first_hash = f"xxhash64({sample}, term)"
    second_hash = f"xxhash64({first_hash})"
    step_width = _gamma(_uniform(first_hash, 0, 32), _uniform(first_hash, 32, 32))
    scale = _gamma(_uniform(second_hash, 0, 21), _uniform(second_hash, 21, 21))
    phase = _uniform(second_hash, 42, 22)
    step = f"floor(log_weight / {step_width} + {phase})"
    log_rank = f"(ln({scale}) - {step_width} * ({step} - {phase} + 1D))"
    return F.expr(
        f"shiftleft(floor({log_rank} * {1 << 21}D), 32) | ((term ^ {step}) & {0xFFFFFFFF}L)"
    )


def _uniform(hash_expr: str, shift: int, width: int) -> str:
    return f"(((shiftright({hash_expr}, {shift}) & {(1 << width) - 1}L) + 0.5D) * {2.0**-width!r}D)"


def _gamma(u1: str, u2: str) -> str:
    """Build a SQL expression for a Gamma(2, 1) variate from two uniform variates."""
    return f"(-ln({u1} * {u2}))"


def _names(keys: Sequence[str]) -> list[str]:
    """Return temporary aliases for the key columns to avoid collisions with intermediate columns."""
    return [f"key{i}" for i in range(len(keys))]


def _alias_keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(key).alias(name) for key, name in zip(keys, _names(keys))]


def _select_fingerprints(signatures: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_columns = [
        F.col(name).alias(key)
        for key, name in zip(keys, _names(keys))
        if key.lower() != "fingerprint"
    ]
    return signatures.select(*key_columns, "fingerprint")
