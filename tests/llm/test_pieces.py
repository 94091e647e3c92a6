from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from docloom.llm.pieces import factorize_rows, hash_strings_128, window_hashes


def test_each_hash_half_matches_iff_strings_are_equal():
    strings = [
        "".join(chars)
        for size in (0, 1, 7, 8, 9, 15, 16)
        for chars in product("a\x00", repeat=size)
    ]
    for half in hash_strings_128(
        pa.array(["skipped", *strings, *reversed(strings)])[1:]
    ):
        assert len(set(half)) == len(strings) and np.array_equal(half, half[::-1])


@pytest.mark.parametrize("width", [1, 3, 20])
def test_window_hashes_match_iff_windows_are_equal(width):
    text = "".join(np.random.default_rng(0).choice(["a", "b"], 40_000))
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    hashes = window_hashes(hash_strings_128(pa.array(list(text)))[0], width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_factorize_rows_assigns_codes_in_order_of_appearance(count):
    columns = np.random.default_rng(0).integers(-100, 100, (2, count))
    seen = {}
    expected = [
        seen.setdefault(row, (len(seen), i))[0] for i, row in enumerate(zip(*columns))
    ]
    codes, first_indices = factorize_rows(*columns)
    assert (codes.tolist(), first_indices.tolist()) == (
        expected,
        [i for _, i in seen.values()],
    )
