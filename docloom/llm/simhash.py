"""SimHash near-duplicate detection, using a grid range join on per-segment popcounts.

Each fingerprint is split into segments whose popcounts form a point on a grid. Flipping a bit changes one popcount by
one, so the Manhattan distance between two points is a lower bound on the Hamming distance. Each point is replicated
to the cells within half the maximum distance, so two points share a cell whenever that bound allows a match.
Candidate pairs that share a cell are then verified by exact Hamming distance.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.llm.columns import (
    hex_digits,
    deduplicate_by_key,
    row_key,
    get_shuffle_partitions,
    unique_column_name,
    sanitize_text,
    words,
)
from docloom.operators.components import find_component_roots, build_spanning_stars
from docloom.operators.lookup import join_on_key
from docloom.session import materialize

_POINT_BATCH_SIZE = 512
_EDGE_BATCH_SIZE = 1 << 20
_EDGE_SCHEMA = "high bigint, low bigint"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (smallest id in its connected component).

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after
    lowercasing A-Z. A text shorter than a shingle is treated as one shingle. Null texts and texts without words get
    fingerprint zero and are matched like any other. Fingerprints within Hamming distance ``max_distance`` are connected.

    Returns one row per input row, so empty input gives empty output. Rows are matched on text only, regardless of
    whether they share an id. ``component_id`` is null if all ids in the component are null.

    ``segment_bits`` only affects performance. Wider segments replicate each point to fewer cells but make the cells
    denser; with 2 bits, about one in fifty billion unrelated pairs shares a cell.
    """
    rows_with_roots = _with_roots(docs, shingle_words, max_distance, segment_bits)
    members = join_on_key(
        rows_with_roots,
        rows_with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id")),
        "root",
        "root",
    )
    return members.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", hex_digits("fingerprint").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Ties are broken by content hash, so reruns are deterministic. Texts without words form one group, exact duplicates
    collapse to one row, and empty input gives empty output. Other columns may have any name.
    """
    rows_with_roots = _with_roots(docs, shingle_words, max_distance, segment_bits)
    key_col = unique_column_name(docs, "row_key")
    canonical_keys = (
        rows_with_roots.groupBy("root")
        .agg(F.min("row_key").alias(key_col))
        .select(key_col)
    )
    return (
        deduplicate_by_key(docs, key_col, row_key())
        .join(canonical_keys, key_col)
        .drop(key_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as all pairs within ``max_distance`` bits.

    Fingerprints are deduplicated and each task reduces its pairs to a spanning forest, so a large cluster of near
    duplicates yields no more edges than cell assignments. Such a cluster also spreads across many cells, because
    almost every differing bit changes the grid point.
    """
    if segment_bits not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments have 2, 4, 8, 16 or 32 bits, and a distance is not negative"
        )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _POINT_BATCH_SIZE):
                points = batch["fingerprint"].slice(start, _POINT_BATCH_SIZE).to_numpy()
                cells, point_indices = find_nearby_cells(
                    points.view(np.uint64), segment_bits, (max_distance + 1) // 2
                )
                yield pa.record_batch(
                    {"cell": cells.view(np.int64), "fingerprint": points[point_indices]}
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, cell_fingerprints in _rebatch_by_cell(batches):
            yield pa.record_batch(
                list(_verify_candidate_pairs(cells, cell_fingerprints, max_distance)),
                ["high", "low"],
            )

    # Repartition explicitly: Spark would size these tasks by the small input, ignoring the fan-out to cells.
    points = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints.sparkSession))
    )
    assignments = points.mapInArrow(assign_cells, "cell bigint, fingerprint bigint")
    return (
        assignments.repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(verify_candidates, _EDGE_SCHEMA)
    )


def find_nearby_cells(
    fingerprints: np.ndarray, segment_bits: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the grid cells within Manhattan ``radius`` of each fingerprint's point, paired with that point's index.

    Each cell is packed into one integer, with every coordinate stored at its segment's bit offset.
    """
    cells = np.zeros(len(fingerprints), np.uint64)
    point_indices = np.arange(len(fingerprints))
    remaining_radius = np.full(len(fingerprints), radius)
    deltas = np.arange(-radius, radius + 1)
    for shift in range(0, 64, segment_bits):
        popcounts = np.bitwise_count(
            (fingerprints >> shift) & ((1 << segment_bits) - 1)
        )
        coords = popcounts[point_indices, None] + deltas
        cell_indices, delta_indices = np.nonzero(
            (abs(deltas) <= remaining_radius[:, None])
            & (coords >= 0)
            & (coords <= segment_bits)
        )
        cells = (
            cells[cell_indices]
            | coords[cell_indices, delta_indices].astype(np.uint64) << shift
        )
        point_indices = point_indices[cell_indices]
        remaining_radius = remaining_radius[cell_indices] - abs(deltas[delta_indices])
    return cells, point_indices


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted cell assignments so that no cell spans two batches."""
    pending = np.zeros((2, 0), np.int64)
    for batch in batches:
        assignments = np.hstack(
            [pending, [column.to_numpy() for column in batch.columns]]
        )
        complete, pending = np.hsplit(
            assignments, np.searchsorted(assignments[0], assignments[0, -1:])
        )
        yield complete
    yield pending


def _verify_candidate_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs within each cell, by increasing index offset, and return a spanning forest of the matches."""
    edges, num_edges = [np.zeros((2, 0), np.int64)], 0
    pending = np.arange(len(cells))
    cell_ends = np.searchsorted(cells, cells, "right")
    offset = 1
    while len(pending := pending[pending + offset < cell_ends[pending]]):
        pairs = np.stack([fingerprints[pending], fingerprints[pending + offset]])
        edges.append(
            pairs[
                :,
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance,
            ]
        )
        num_edges = num_edges + edges[-1].shape[1]
        offset = offset + 1
        if num_edges > _EDGE_BATCH_SIZE:
            edges = [np.stack(build_spanning_stars(*np.hstack(edges)))]
            num_edges = 0
    return build_spanning_stars(*np.hstack(edges))


def _with_roots(
    docs: DataFrame, shingle_words: int, max_distance: int, segment_bits: int
) -> DataFrame:
    """Return the distinct rows with ``root``, the representative fingerprint of their connected component."""
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    roots = find_component_roots(
        find_near_duplicate_edges(fingerprints, max_distance, segment_bits)
    )
    return join_on_key(fingerprints, roots, "fingerprint", "node").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the fingerprint and occurrence count of each distinct row.

    Duplicate rows are aggregated together, which does not change the per-bit majority vote.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    tokenized = docs.select(
        row_key().alias("row_key"),
        "doc_id",
        words(_ascii_lower(sanitize_text())).alias("words"),
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    shingle = F.concat_ws(
        " ",
        *(F.get("words", F.col("start") + offset) for offset in range(shingle_words)),
    )
    hashes = tokenized.withColumn("start", F.explode_outer(starts)).select(
        "row_key",
        "doc_id",
        "start",
        F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0).alias("hash"),
    )
    # Each sum packs the counters for two bit positions into its low and high 32 bits.
    votes = [
        F.expr(f"sum(shiftright(hash, {bit}) & {1 << 32 | 1}L)").alias(f"votes{bit}")
        for bit in range(32)
    ]
    vote_counts = hashes.groupBy("row_key", "doc_id").agg(
        F.count("*").alias("shingles"),
        F.count_if(F.col("start") == 0).alias("copies"),
        *votes,
    )
    bit_exprs = (
        f"shiftleft(bigint(2 * (shiftright(votes{bit % 32}, {bit & 32}) & {0xFFFFFFFF}L) > shingles), {bit})"
        for bit in range(64)
    )
    fingerprint = F.expr(" | ".join(bit_exprs)).alias("fingerprint")
    return vote_counts.select("row_key", "doc_id", "copies", fingerprint)


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only safe on pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
