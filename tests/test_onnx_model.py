"""Tests for ONNX embeddings, using a synthetic lookup-table model."""

import numpy as np
import pytest

from docloom.functions.onnx_model import OnnxModel
from docloom.plans.embeddings import embed_plots
from tests.support.tables import write_tables

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

FLOAT, INT64 = 1, 7


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(field_number, value) for field_number, value in fields)


def build_lookup_model(table):
    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    weights = encode_protobuf(
        *((1, size) for size in table.shape),
        (2, FLOAT),
        (8, b"table"),
        (9, table.tobytes())
    )
    gather_node = encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    io_fields = (11, encode_value_info(b"input_ids", INT64)), (
        12,
        encode_value_info(b"tokens", FLOAT),
    )
    graph = encode_protobuf((1, gather_node), (2, b"net"), (5, weights), *io_fields)
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_text_longer_than_token_window_is_not_truncated(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "sea": 1, "ship": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        build_lookup_model(np.eye(3, dtype=np.float32))
    )
    model = OnnxModel(str(tmp_path), window=2)
    assert model(["sea"]).tolist() == [[0, 1, 0]]

    source = write_tables(
        tmp_path, movies=[{"_id": "1", "plot": "sea sea sea ship ship ship ship"}]
    )
    assert embed_plots(spark, source, model=model).first().embedding == pytest.approx(
        [0, 0.6, 0.8]
    )
