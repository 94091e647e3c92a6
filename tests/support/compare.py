"""Helpers for comparing results regardless of row order."""

import json
import math
from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame


def collect_rows(result) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def only(result, *columns) -> list[dict]:
    return [{name: row[name] for name in columns} for row in collect_rows(result)]


def normalize_json(text):
    """Parse JSON text into a canonical form for comparison by value: 1 equals 1.0, but not true."""

    def parse_number(literal):
        return "number", Fraction(literal)

    def normalize_object(pairs):
        return "object", sorted(pairs, key=lambda pair: pair[0])

    return text and (
        "json",
        json.loads(
            text,
            parse_int=parse_number,
            parse_float=parse_number,
            object_pairs_hook=normalize_object,
        ),
    )


def _split_exact_and_float_columns(row, json_columns):
    """Return the repr of a row's non-float columns and the (name, value) pairs of its float columns."""
    exact = {
        name: normalize_json(value) if name in json_columns else value
        for name, value in row.items()
    }
    floats = {
        name: exact.pop(name) for name, value in row.items() if isinstance(value, float)
    }
    return repr(exact), list(floats.items())


def assert_same_rows(actual, expected, json_columns=()):
    """Assert that columns match in order and rows match as multisets. Floats are compared with a small tolerance."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    if actual and expected:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])}, expected {list(expected[0])}"
    actual_sorted, expected_sorted = (
        sorted(_split_exact_and_float_columns(row, json_columns) for row in rows)
        for rows in (actual, expected)
    )
    actual_counts = Counter(key for key, _ in actual_sorted)
    expected_counts = Counter(key for key, _ in expected_sorted)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    for (key, actual_floats), (_, expected_floats) in zip(
        actual_sorted, expected_sorted
    ):
        for (name, actual_value), (_, expected_value) in zip(
            actual_floats, expected_floats
        ):
            assert math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ), f"{name} is {actual_value}, not {expected_value}, in {key}"


def count_scanned_files(df: DataFrame) -> int:
    """Execute the query and return the number of files scanned. The plan must not contain a shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numFiles").value()
        for i in range(leaves.size())
    )
