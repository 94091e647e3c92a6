from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from docloom.llm import jobs, mixing
from docloom.sources.tables import create_small_df
from tests.llm.corpus import documents, generate_text, collect_row_counts, split_words


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= over_cap


def test_each_source_meets_its_target(spark, corpus_dir, docs):
    rows = jobs.source_mix_report(spark, corpus_dir).collect()
    sizes = Counter()
    sampled_words = Counter()
    expected = Counter(
        (row.doc_id, row.source, len(split_words(row.text))) for row in docs.collect()
    )
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == expected
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = sampled_words[row.source] // row.source_size
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_excess_from_capped_sources_is_redistributed():
    sizes = {"a": 10, "b": 60, "c": 930, "d": 0, "e": 50}
    weights = {"a": 2, "b": 1, "c": 3, "d": 5}
    assert mixing.compute_capped_targets(sizes, weights, 3) == {
        "a": 30,
        "b": 180,
        "c": 840,
        "d": 0,
        "e": 0,
    }
    assert mixing.compute_capped_targets({"a": 5, "b": 5}, {"a": 1, "b": 2}, 3) == {
        "a": Fraction(10, 3),
        "b": Fraction(20, 3),
    }


def test_schedule_follows_van_der_corput_sequence(spark):
    bounds = [0, 1, 1, 38, 300, 777]
    rows = [(stream, *bounds[stream : stream + 2]) for stream in range(5)]
    sources_df = create_small_df(
        spark, rows, "stream int, first_point bigint, end_point bigint"
    )
    expected, block_counts = Counter(), Counter()
    for slot, point in enumerate(
        sorted(range(777), key=lambda point: f"{point:010b}"[::-1])
    ):
        stream, start, end = next(row for row in rows if row[1] <= point < row[2])
        expected[stream, block_counts[stream], slot] += 1
        assert abs(block_counts[stream] - slot * (end - start) / 777) < 4
        block_counts[stream] += 1
    assert collect_row_counts(mixing.schedule_blocks(sources_df, 777)) == expected


def test_pieces_fill_fixed_size_blocks_without_gaps(odd_docs):
    pieces_by_slot = defaultdict(list)
    for piece in (
        mixing.mix_sources(odd_docs, jobs.cycling_weights, block_words=100)
        .pieces.sort("position")
        .collect()
    ):
        assert piece.position == sum(
            previous.n_words for previous in pieces_by_slot[piece.slot]
        )
        assert 0 <= piece.first_word < piece.first_word + piece.n_words <= piece.size
        pieces_by_slot[piece.slot].append(piece)
    assert sorted(pieces_by_slot) == list(range(len(pieces_by_slot)))
    assert all(
        len({piece.source for piece in pieces}) == 1
        for pieces in pieces_by_slot.values()
    )
    partial_block_sources = [
        pieces[0].source
        for pieces in pieces_by_slot.values()
        if sum(piece.n_words for piece in pieces) != 100
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))


def test_mix_depends_on_seed_but_not_on_partitioning(odd_docs):
    def collect_pieces(docs, seed):
        return collect_row_counts(
            mixing.mix_sources(docs, {"web": 1, None: 2.5}, seed=seed).pieces
        )

    assert (
        collect_pieces(odd_docs, 1)
        == collect_pieces(odd_docs.repartition(7), 1)
        != collect_pieces(odd_docs, 2)
    )


def test_sources_are_upsampled_and_downsampled_to_targets(spark):
    docs = documents(
        spark,
        [(i, generate_text(i, 50), "small" if i < 10 else "large") for i in range(100)],
    )
    mixed_df = mixing.mix_sources(docs, {"small": 1, "large": 1}).documents(docs)
    row_counts = collect_row_counts(mixed_df)
    assert row_counts.keys() <= collect_row_counts(docs).keys()
    assert Counter((row[3], count) for row, count in row_counts.items()) == {
        ("small", 3): 10,
        ("large", 1): 70,
    }


def test_duplicate_rows_do_not_fan_out(spark):
    docs = documents(
        spark, [(1, "a b", "copies")] * 7 + [(i, "c d", "others") for i in range(2, 5)]
    )
    mixed_df = mixing.mix_sources(docs, {"copies": 1, "others": 1}).documents(docs)
    assert collect_row_counts(mixed_df, "source") == {("copies",): 5, ("others",): 5}


def test_blocks_contain_every_word_of_an_epoch_in_order(spark, odd_docs):
    docs = odd_docs.withColumns(
        {"source": F.lit(None).cast("string"), "spans": F.lit(1)}
    )
    blocks = (
        mixing.mix_sources(docs, {None: 1}, block_words=100)
        .blocks(docs)
        .sort("slot")
        .collect()
    )
    assert [block.slot for block in blocks] == list(range(len(blocks)))
    assert {block.n_words for block in blocks[:-1]} == {100}
    actual = defaultdict(list)
    expected = defaultdict(list)
    for block in blocks:
        assert sum(len(split_words(text)) for text in block.texts) == block.n_words
        for doc_id, text in zip(block.doc_ids, block.texts, strict=True):
            actual[doc_id] += split_words(text)
    for row in docs.collect():
        expected[row.doc_id].append(split_words(row.text))
    assert actual.keys() <= expected.keys()
    for doc_id, texts in expected.items():
        assert actual[doc_id] in (sum(order, []) for order in permutations(texts))


def test_empty_input_produces_no_blocks(spark):
    docs = documents(spark, [])
    assert mixing.mix_sources(docs, jobs.cycling_weights).blocks(docs).isEmpty()
