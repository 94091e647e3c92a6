"""Document quality scoring using two heuristic rules and boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.batches import (
    count_true_per_segment,
    flatten_bytes,
    with_computed_columns,
)
from docloom.llm.boosting import Forest, fit_forest
from docloom.llm.columns import sanitize_text
from docloom.llm.pieces import Pieces, factorize_rows
from docloom.operators.ordered import draw

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_CHARACTER_CLASSES = {
    "spaces": b" \t\n\v\f\r",
    "symbols": b"#*$%&|<>",
    "digits": b"0123456789",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "stops": b".!?",
}
_BYTE_CLASSES = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if byte in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Each feature is (numerator, denominator, monotonic constraint). With -1, a higher value never raises the score.
FEATURES = {
    "word_length": ("word_chars", "n_words", 0),
    "words_per_line": ("n_words", "n_lines", 0),
    "stops_per_word": ("n_stops", "n_words", 0),
    "distinct_word_share": ("n_distinct_words", "n_words", 0),
    "capital_share": ("n_capitals", "word_chars", 0),
    "digit_share": ("n_digits", "word_chars", -1),
    "symbols_per_word": ("n_symbols", "n_words", -1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", -1),
    "repeated_word_share": ("n_repeat_words", "n_words", -1),
}
_QUALITY_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, quality_score double"""


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000, **tree_options
) -> Forest:
    """Train boosted trees on ``labels``, which has a ``doc_id`` and a binary ``quality`` (0 or 1) per row.

    Up to ``max_labelled`` documents are sampled by id hash, and their features are collected to the driver. Null or
    conflicting labels are ignored, as are documents that already fail the base rules.
    Rows are deduplicated by id. If no usable labels remain, the model scores every document 0.5.
    """
    quality = F.col("quality").cast("int")
    consistent_labels = (
        labels.filter(F.isnotnull("doc_id") & quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("quality"))
        .filter("quality IN (0, 1)")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(draw(consistent_labels, "doc_id", max_labelled)), "doc_id"
    )

    def extract_features(texts: pa.Array) -> dict:
        counts = compute_text_statistics(texts)
        return {
            "features": list(build_feature_matrix(counts)),
            "base_failed": _fails_base_rules(counts),
        }

    features_df = with_computed_columns(
        labelled_docs,
        sanitize_text(),
        extract_features,
        "features array<double>, base_failed boolean",
    )
    training_df = (
        features_df.filter(~F.col("base_failed"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
    )
    sample = training_df.toArrow().sort_by("doc_id")
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    monotonic_constraints = [constraint for _, _, constraint in FEATURES.values()]
    return fit_forest(
        feature_matrix,
        sample["quality"].to_numpy(),
        monotonic_constraints,
        **tree_options,
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add five counts from ``compute_text_statistics``, plus ``base_failed``, ``quality_score`` and ``kept``.

    A text fails the base rules if it has fewer than 20 words or over 30% of its words are in repeated passages, so
    null and empty texts fail. ``kept`` is true for texts that pass and score at least ``min_score``. Each row is
    scored independently on its full text, so duplicate rows are allowed and empty input gives empty output.
    Other columns may be null and pass through, unless their names collide with an output column.
    """

    def score_batch(texts: pa.Array) -> dict:
        counts = compute_text_statistics(texts)
        failed = _fails_base_rules(counts)
        scores = model.probability(build_feature_matrix(counts))
        return counts | {
            "base_failed": failed,
            "quality_score": scores,
            "kept": ~failed & (scores >= min_score),
        }

    return with_computed_columns(docs, sanitize_text(), score_batch, _QUALITY_SCHEMA)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact character, word and line counts for each text.

    The counts include:

    - ``word_chars``: code points within words.
    - ``n_symbols``: characters from ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    """
    data, offsets = flatten_bytes(texts)
    classes = _BYTE_CLASSES[data]
    counts = {
        f"n_{name}": count_true_per_segment(classes == class_id, offsets)
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }
    words = Pieces.words(texts)
    lines = Pieces.lines(texts)
    lines = lines.without(
        pc.binary_length(pc.ascii_trim_whitespace(lines.items)).to_numpy() == 0
    )
    word_ids, first_word_indices = _factorize_per_text(words)
    return counts | {
        "n_words": words.counts(),
        "word_chars": pc.utf8_length(texts).to_numpy() - counts["n_spaces"],
        "n_distinct_words": np.diff(np.searchsorted(first_word_indices, words.offsets)),
        "n_lines": lines.counts(),
        "n_dup_lines": lines.counts()
        - np.diff(np.searchsorted(_factorize_per_text(lines)[1], lines.offsets)),
        "n_repeat_words": count_true_per_segment(
            _in_repeated_window(words, word_ids), words.offsets
        ),
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES.values()
        ]
    )


def _fails_base_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _factorize_per_text(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    return factorize_rows(
        pieces.rows().astype(np.int64) << 32
        | pieces.items.dictionary_encode().indices.to_numpy()
    )


def _in_repeated_window(words: Pieces, word_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams, extending prefixes one word at a time and pruning those that occur only once."""
    starts = words.window_starts(REPEAT_WINDOW)
    prefix_ids = word_ids[starts]
    for length in range(1, REPEAT_WINDOW + 1):
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
        if length < REPEAT_WINDOW:
            prefix_ids = factorize_rows(
                prefix_ids.astype(np.int64) << 32 | word_ids[starts + length]
            )[0]
    return words.covered(starts, REPEAT_WINDOW)
