import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docloom.llm import jobs, token_files
from docloom.llm.range_coder import compress_ids, decompress_ids
from tests.llm.corpus import collect_row_counts

RNG = np.random.default_rng(0)
TOKEN_STREAMS = {
    "one id": np.array([2**32 - 1]),
    "constant": np.full(70_000, 7),
    "uniform": RNG.integers(0, 200_000, 300_001),
    "skewed": RNG.zipf(1.3, 200_000) % 50_000,
}


def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, corpus_dir, docs, word_tokenizer
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = Counter()
    for row in docs.collect():
        ids = np.array(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected[row.doc_id, len(ids), zlib.crc32(ids)] += 1
    rows = sorted(
        jobs.token_file_report(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))


def test_small_blocks_round_trip_with_whitespace_preserving_tokenizer(
    spark, odd_docs, byte_tokenizer, out_dir
):
    token_files.write_token_files(
        odd_docs, out_dir, byte_tokenizer, end_id=50256, block_ids=1_000
    )
    assert spark.read.parquet(f"{out_dir}/blocks").count() > 10
    rows = token_files.read_token_files(spark, out_dir).sort("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    texts = Tokenizer.from_file(byte_tokenizer).decode_batch(
        [np.frombuffer(row.token_ids, "<u4")[:-1] for row in rows],
        skip_special_tokens=False,
    )
    assert Counter(zip((row.doc_id for row in rows), texts)) == collect_row_counts(
        odd_docs.fillna(""), "doc_id", "text"
    )


@pytest.mark.parametrize("name", TOKEN_STREAMS)
def test_compression_round_trips_token_ids(name):
    ids = TOKEN_STREAMS[name].astype(np.uint32)
    assert np.array_equal(decompress_ids(compress_ids(ids)), ids)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 1, 2, 49_407, 2**32 - 1]), min_size=1, max_size=40),
    st.integers(1, 30),
)
def test_compression_round_trips_repeating_patterns(pattern, repeats):
    assert (
        decompress_ids(compress_ids(np.array(pattern * repeats, np.uint32))).tolist()
        == pattern * repeats
    )


def test_each_context_order_improves_compression():
    def bits_per_id(ids) -> float:
        return 8 * len(compress_ids(np.array(ids, np.uint32))) / len(ids)

    pairs = RNG.integers(0, 16, (100_000, 2))
    assert bits_per_id(RNG.geometric(0.5, 200_000)) < 2.3
    assert bits_per_id(np.tile(RNG.permutation(1_000), 200)) < 0.7
    # Every third ID is determined by the previous two, but by neither alone: 8 bits of entropy per triple, not 12.
    assert (
        bits_per_id(
            np.column_stack([pairs + [0, 16], 32 + pairs.sum(axis=1) % 16]).ravel()
        )
        < 4.1
    )


def test_decode_block_detects_corruption():
    doc_ids = pa.array([4, None])
    lengths = np.array([600, 400])
    ids = np.arange(1_000, dtype=np.uint32)
    payload = token_files.encode_block(doc_ids, lengths, ids)
    assert np.array_equal(token_files.decode_block(doc_ids, lengths, payload), ids)
    # Deliberately corrupt the block: flip a bit, truncate the payload, or swap the document lengths.
    flipped = payload[:100] + bytes([payload[100] ^ 1]) + payload[101:]
    for block in [
        (doc_ids, lengths, flipped),
        (doc_ids, lengths, payload[:-9]),
        (doc_ids, lengths[::-1], payload),
    ]:
        with pytest.raises(ValueError, match="damaged"):
            token_files.decode_block(*block)
