from math import inf, nan

import pytest
from pyspark.sql import functions as F

from docloom.functions import vectors

VECTORS_BY_STATUS = {
    "ok": [[1.0, 0.0], [-1.0, -2.0], [0.0, -1e-44], [3e38, -3e38]],
    "missing": [None],
    "wrong_length": [[], [1.0], [1.0, 2.0, None]],
    "bad_value": [
        [1.0, None],
        [None, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
        [inf, None],
    ],
    "zero": [[0.0, -0.0]],
}


@pytest.mark.parametrize("element", ["float", "double"])
def test_vector_is_valid_iff_status_is_ok(spark, element):
    cases = [
        (status, vector)
        for status, examples in VECTORS_BY_STATUS.items()
        for vector in examples
    ]
    df = spark.createDataFrame(cases, f"expected string, vector array<{element}>")
    vector = F.col("vector")
    result = df.select(
        vectors.verdict(vector, 2), vectors.is_valid_vector(vector, 2)
    ).collect()
    assert result == [(status, status == "ok") for status, _ in cases]
