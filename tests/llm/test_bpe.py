import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docloom.llm import bpe, jobs
from docloom.llm.bpe_prefixes import PrefixEncoder
from docloom.llm.tables import resolve_tokenizer_path
from docloom.llm.token_ids import (
    ID_LIST_TYPE,
    WordEncoder,
    supports_word_encoding,
    build_library_encoder,
    read_tokenizer,
)
from docloom.sources.tables import create_small_df
from tests.llm.corpus import generate_text, collect_row_counts

FRAGMENTS = [
    *"aaet!.-=' \n\u0301\u00a0Σİ1",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
    "😀",
]


def reference_bpe_merge(symbols: list[int], merges: list[tuple]) -> list[int]:
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    while candidates := [
        (*ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        _, merged, i = min(candidates)
        symbols = [*symbols[:i], merged, *symbols[i + 2 :]]
    return symbols


def test_bpe_report_matches_tokenizers_library(spark, corpus_dir, docs, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = Counter()
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            row.doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert collect_row_counts(jobs.bpe_report(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_tokenizers_library_for_arbitrary_text(name, by_word):
    config = read_tokenizer(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    codec = bpe.Codec(config)
    library_encoder = build_library_encoder(config)
    assert supports_word_encoding(config) == by_word

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
    @example(
        " ".join(
            f"{chr(code)} A{chr(code)}. a.{chr(code)} a{chr(code)}S"
            for code in range(0x250)
        )
    )
    def assert_ids_match(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.encode(pa.array([text]))["token_ids"].to_pylist() == [
            np.array(ids, "<u4").tobytes()
        ]
        assert library_encoder(pa.array([text]))[0].tolist() == ids

    assert_ids_match()


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_for_random_merges(seed):
    rng, merges = random.Random(seed), []
    for merged in range(3, 40):
        merges.append(
            (
                int(rng.triangular(0, merged, 0)),
                int(rng.triangular(0, merged, 0)),
                merged,
            )
        )
    encoder = PrefixEncoder(range(3), merges)
    for _ in range(200):
        symbols = rng.choices(range(3), [4, 2, 1], k=rng.randrange(30))
        assert encoder.encode(symbols) == reference_bpe_merge(symbols, merges)


def test_byte_level_encoding_round_trips(odd_docs, byte_tokenizer):
    decoded = bpe.decode(bpe.encode(odd_docs, byte_tokenizer), byte_tokenizer)
    assert collect_row_counts(decoded, "doc_id", "decoded") == collect_row_counts(
        odd_docs.fillna(""), "doc_id", "text"
    )


def test_decode_ignores_null_and_unknown_ids(spark, word_tokenizer):
    df = create_small_df(
        spark,
        [[None], [np.array([0, 2**32 - 1, 49_407], "<u4").tobytes()]],
        "token_ids binary",
    )
    assert [row.decoded for row in bpe.decode(df, word_tokenizer).collect()] == [
        "",
        "! <|endoftext|>",
    ]


def test_full_word_cache_does_not_affect_output():
    def encode_code_points(words):
        return pa.array([list(map(ord, word)) for word in words], ID_LIST_TYPE)

    encoder = WordEncoder(encode_code_points, encode_code_points, cache_bytes=2_000)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert "".join(map(chr, encoder(pa.array([text]))[0])) == "".join(text.split())


def test_rejects_options_that_change_token_ids(word_tokenizer):
    config = read_tokenizer(word_tokenizer)
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(config)
