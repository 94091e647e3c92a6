"""Mix data sources to target weights using a low-discrepancy schedule.

Each source is reshuffled every epoch and split into blocks with a fixed word count. The van der Corput sequence,
mapped through the cumulative source proportions, assigns a source to each output slot, and a source's n-th slot gets
its n-th block. This preserves the source proportions in any contiguous range of the mix, not just overall.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.llm.columns import (
    deduplicate_by_key,
    row_key,
    get_shuffle_partitions,
    unique_column_name,
    sanitize_text,
    with_offset,
    words,
)
from docloom.operators.lookup import join_on_key, collect_ordered_list
from docloom.session import materialize
from docloom.sources.tables import create_small_df

MAX_SOURCES = 200_000
_POINTS_PER_ROW = 1 << 16
_SOURCE_SCHEMA = """
    source string, stream int, source_size bigint, target double, quota bigint, first_point bigint, end_point bigint"""

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class Mix:
    """Sampling plan for a data mix.

    ``pieces`` defines the mix, ordered by ``slot`` and ``position``. Each row selects ``n_words`` words starting at
    ``first_word`` from document ``doc_id``, in the given ``epoch`` of its ``source``.
    """

    pieces: DataFrame
    sized: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sampled_words = self.pieces.groupBy("row_key", "copy").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sized.join(sampled_words, ["row_key", "copy"], "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, each repeated once per epoch in which it is sampled.

        Texts are never truncated: the document at which a source reaches its target is included if at least half of it
        is sampled. Rows with the same id, text and source are all represented by one of those rows.
        """
        key_col = unique_column_name(docs, "row_key")
        repeats_col = unique_column_name(docs, "times")
        repeats = F.floor(F.sum("n_words") / F.max("size") + 0.5)
        counts = (
            self.pieces.groupBy(F.col("row_key").alias(key_col))
            .agg(repeats.alias(repeats_col))
            .filter(F.col(repeats_col) > 0)
        )
        sampled = deduplicate_by_key(docs, key_col, row_key("source")).join(
            materialize(counts), key_col
        )
        return sampled.withColumn(
            repeats_col, F.explode(F.sequence(F.lit(1), repeats_col))
        ).drop(key_col, repeats_col)

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mixed text blocks, one row per ``slot`` with ``source``, ``n_words``, ``doc_ids`` and ``texts``.

        ``texts`` holds the space-joined words that each document contributes to the block. Each document is tokenized
        once, regardless of how many blocks it spans. Other columns are ignored, and an empty mix produces no blocks.
        """
        span = F.struct("slot", "position", "source", "doc_id", "first_word", "n_words")
        spans = self.pieces.groupBy("row_key", "copy").agg(
            F.collect_list(span).alias("spans")
        )
        texts = deduplicate_by_key(
            docs.select("doc_id", "text", "source"), "row_key", row_key("source")
        )
        tokenized = join_on_key(
            spans, texts.select("row_key", "text"), "row_key", "row_key", "inner"
        ).select("spans", words(sanitize_text()).alias("words"))
        span_words = F.slice(
            "words", F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
        )
        span_texts = tokenized.select("words", F.inline("spans")).withColumn(
            "text", F.array_join(span_words, " ")
        )
        return span_texts.groupBy("slot", "source").agg(
            F.sum("n_words").alias("n_words"),
            collect_ordered_list(F.col("doc_id"), "position").alias("doc_ids"),
            collect_ordered_list(F.col("text"), "position").alias("texts"),
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    max_epochs: int = 3,
    fraction: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``fraction`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources in code point order,
    nulls last. Null is treated as a regular source, and sources without a weight are excluded. Each source is capped
    at ``max_epochs`` epochs, and any shortfall is redistributed to the others. Targets are met exactly in words, so a
    source's last block may be partial.

    Text that is null or has no words is never sampled. Duplicate rows count as separate documents, and ids may be null
    or duplicated. Empty input produces an empty mix, and other columns are ignored. The plan is deterministic given
    the rows and ``seed``. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    if max_epochs < 1 or block_words < 1 or fraction < 0:
        raise ValueError(
            "max_epochs and block_words must be positive, and share must not be negative"
        )
    spark = docs.sparkSession
    doc_sizes = docs.select(
        row_key("source").alias("row_key"),
        "doc_id",
        "source",
        F.size(words(sanitize_text())).cast("bigint").alias("size"),
    )
    distinct_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("copies"))
    )
    sizes = _collect_source_sizes(distinct_docs)
    targets = compute_capped_targets(
        sizes,
        weights(list(sizes)) if callable(weights) else weights,
        max_epochs,
        fraction,
    )
    sources, num_slots = _build_source_table(spark, sizes, targets, block_words)
    rows = distinct_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    sized_docs = rows.join(
        F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])
    ).drop(sources["source"])
    # Materialize the schedule; otherwise the optimizer estimates it to be as small as the source table.
    pieces = _split_into_blocks(sized_docs, block_words, seed).join(
        materialize(schedule_blocks(sources, num_slots)), ["stream", "block"]
    )
    return Mix(pieces.drop("stream", "block"), sized_docs)


def compute_capped_targets(
    sizes: Mapping, weights: Weights, max_epochs: int, fraction: float = 1.0
) -> dict:
    """Allocate the word budget by weight, capping each source at ``max_epochs`` times its size."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(fraction) * sum(sizes.values())
    weight_left = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            words_left * active_weights[source] / weight_left,
            max_epochs * sizes[source],
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - active_weights[source]
    return targets


def schedule_blocks(sources: DataFrame, num_slots: int) -> DataFrame:
    """Assign an output ``slot`` to each ``block`` of each ``stream``.

    The streams partition the points 0 to ``num_slots - 1``, and the van der Corput sequence visits each point once.
    A point's slot is its global rank in that order, and its block is its rank within its stream.
    """
    last_point = F.col("end_point") - 1
    runs = sources.filter("end_point > first_point").withColumn(
        "run", F.explode(F.sequence("first_point", last_point, F.lit(_POINTS_PER_ROW)))
    )
    points = runs.repartition(
        math.ceil((num_slots + 1) / _POINTS_PER_ROW), "run"
    ).withColumn(
        "point",
        F.explode(
            F.sequence("run", F.least(F.col("run") + _POINTS_PER_ROW - 1, last_point))
        ),
    )
    return points.select(
        "stream",
        _count_visited_before("first_point", "end_point", num_slots).alias("block"),
        _count_visited_before("0", f"{num_slots}L", num_slots).alias("slot"),
    )


def _count_visited_before(start: str, end: str, num_slots: int) -> Column:
    """Count the points in ``[start, end)`` that precede ``point`` in the van der Corput sequence.

    The sequence is in bit-reversed order: a preceding number matches ``point`` below one of its set bits and has a
    zero at that bit. Each set bit therefore defines a residue class, which can be counted without sorting.
    """

    def residue_count(bit: int, bound: str) -> str:
        return f"shiftright({bound} - 1 - (point & {(1 << bit) - 1}L), {bit + 1})"

    bits = range(max(1, num_slots.bit_length()))
    return F.expr(
        " + ".join(
            f"getbit(point, {bit}) * ({residue_count(bit, end)} - {residue_count(bit, start)})"
            for bit in bits
        )
    )


def _collect_source_sizes(distinct_docs: DataFrame) -> dict:
    totals = distinct_docs.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")))
    sizes = dict(
        totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them into the classes that are to be weighted"
        )
    return sizes


def _build_source_table(
    spark: SparkSession, sizes: dict, targets: dict, block_words: int
) -> tuple[DataFrame, int]:
    """Return a table assigning each source a contiguous range of points (one per block), and the total point count."""
    bounds = [
        0,
        *accumulate(-(-round(targets[source]) // block_words) for source in sizes),
    ]
    rows = [
        (
            source,
            stream,
            size,
            float(targets[source]),
            round(targets[source]),
            bounds[stream],
            bounds[stream + 1],
        )
        for stream, (source, size) in enumerate(sizes.items())
    ]
    return create_small_df(spark, rows, _SOURCE_SCHEMA), bounds[-1]


def _split_into_blocks(sized_docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, and split documents at block boundaries."""
    epochs = sized_docs.filter("size > 0 AND quota > 0").withColumn(
        "epoch", F.explode(F.expr("sequence(0, (quota - 1) div source_size)"))
    )
    hashed = epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "row_key", "copy")
    )
    # Buckets are contiguous hash ranges, so the ordering is independent of the bucket count.
    bucket_bits = get_shuffle_partitions(sized_docs.sparkSession).bit_length() + 1
    hashed = hashed.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    doc_offsets = with_offset(
        hashed, ["stream", "epoch"], "bucket", ["draw", "row_key", "copy"], "size"
    )
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    spans = doc_offsets.withColumns(
        {"start": start, "stop": F.least(start + F.col("size"), "quota")}
    ).filter("start < stop")
    blocks = F.expr(
        f"sequence(start div {block_words}, greatest(start, stop - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    slice_start = F.greatest("start", block_start)
    return spans.withColumn("block", F.explode(blocks)).select(
        *("stream", "block", "source", "doc_id", "row_key", "copy", "size", "epoch"),
        (slice_start - block_start).alias("position"),
        (slice_start - F.col("start")).alias("first_word"),
        (F.least("stop", block_start + block_words) - slice_start).alias("n_words"),
    )
