"""Write and read a corpus as a single compressed stream of token ids.

The stream is split into independently compressed and checksummed blocks, so each can be read or verified on its own.
Parquet is only a container for the blocks, which gives them Spark's atomic commit on every file system:

``blocks/``  ``part`` and ``offset`` locate a block in the stream, and ``doc_ids`` and ``lengths`` list its documents.
             ``payload`` holds ``MAGIC``, the CRC-32 of the ids, the range-coded ids, and a CRC-32 over all of these
             plus ``doc_ids`` and ``lengths``.
``parts/``   ``start`` is the number of ids before each ``part``. Written last, so it also acts as a completion marker.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docloom.llm.batches import lengths_to_offsets, broadcast_cached, iter_slices
from docloom.llm.blocks import LARGE_ROW_WRITE_OPTIONS
from docloom.llm.columns import doc_id_sort_key, sanitize_text
from docloom.llm.range_coder import compress_ids, decompress_ids
from docloom.llm.token_ids import (
    ID_TYPE,
    build_library_encoder,
    pack_ids,
    read_tokenizer,
)

MAGIC = b"DLT1"
_CRC_BYTES = 4
_BLOCK_SCHEMA = "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary"
_SLICE_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 1 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Null or empty texts produce only ``end_id``. Null ids sort last, ties on id are broken by text hash, and duplicate
    rows are preserved. A block is flushed after the first slice of documents that brings it to ``block_ids`` tokens,
    so documents never span blocks. Empty input produces files with no blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = broadcast_cached(
        spark, build_library_encoder(read_tokenizer(tokenizer_file))
    )
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in iter_slices(
                batch["text"], min(_SLICE_BYTES, ID_TYPE.itemsize * block_ids)
            ):
                ids, offsets = encoder()(batch["text"][row_slice])
                yield batch["doc_id"][row_slice], np.diff(offsets) + 1, np.insert(
                    ids, offsets[1:], end_id
                )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, lengths, ids in _accumulate_blocks(
            tokenize_batches(batches), block_ids
        ):
            row = (
                partition_id,
                offset,
                len(ids),
                doc_ids.to_pylist(),
                lengths,
                encode_block(doc_ids, lengths, ids),
            )
            yield pa.record_batch([[value] for value in row], schema=schema)
            offset += len(ids)

    sort_keys = doc_id_sort_key(), F.isnull("doc_id"), F.xxhash64("text")
    partitioned_docs = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange(*sort_keys)
    blocks = (
        partitioned_docs.sortWithinPartitions(*sort_keys)
        .withColumn("text", sanitize_text())
        .mapInArrow(encode_partition, _BLOCK_SCHEMA)
    )
    blocks.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(f"{folder}/blocks")
    totals = (
        _read_blocks(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals.withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding_window))
    ).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``token_ids``.

    A checksum mismatch in any block fails the job.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, payload in zip(*batch.columns):
                lengths = lengths.values.to_numpy()
                ids = decode_block(doc_ids.values, lengths, payload.as_py())
                offsets = lengths_to_offsets(lengths)
                columns = [
                    doc_ids.values,
                    start.as_py() + offsets[:-1],
                    lengths,
                    pack_ids(ids, offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )

    # Safe to broadcast: there is one row per write task, regardless of corpus size.
    partition_offsets = F.broadcast(
        spark.read.schema("part int, start bigint").parquet(f"{folder}/parts")
    )
    blocks = (
        _read_blocks(spark, folder)
        .join(partition_offsets, "part")
        .withColumn("start", F.col("start") + F.col("offset"))
    )
    return blocks.select("start", "doc_ids", "lengths", "payload").mapInArrow(
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def encode_block(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize a block's token ids into a compressed, checksummed payload."""
    body = MAGIC + _crc(ids.astype(ID_TYPE, copy=False)) + compress_ids(ids)
    return body + _checksum(doc_ids, lengths, body)


def decode_block(doc_ids: pa.Array, lengths: np.ndarray, payload: bytes) -> np.ndarray:
    """Decode a block's token ids, verifying checksums before and after decompression."""
    body = payload[:-_CRC_BYTES]
    ids_offset = len(MAGIC) + _CRC_BYTES
    if not body.startswith(MAGIC) or not payload.endswith(
        _checksum(doc_ids, lengths, body)
    ):
        raise ValueError(
            f"the token block that starts with document {doc_ids[0]} is damaged"
        )
    ids = decompress_ids(body[ids_offset:])
    if _crc(ids) != body[len(MAGIC) : ids_offset]:
        raise ValueError(
            f"the token block that starts with document {doc_ids[0]} decodes to the wrong ids"
        )
    return ids


def _checksum(doc_ids: pa.Array, lengths: np.ndarray, body: bytes) -> bytes:
    doc_metadata = np.stack(
        [doc_ids.is_null().to_numpy(False), doc_ids.fill_null(0).to_numpy(), lengths]
    ).astype("<i8")
    return _crc(doc_metadata.tobytes() + body)


def _crc(data: bytes | np.ndarray) -> bytes:
    return zlib.crc32(data).to_bytes(_CRC_BYTES, "little")


def _accumulate_blocks(chunks: Iterator[tuple], block_ids: int) -> Iterator[tuple]:
    """Buffer (document ids, lengths, token ids) chunks, flushing a block at ``block_ids`` tokens or at end of input."""

    def concat_chunks(buffer: list[tuple]) -> tuple:
        doc_ids, lengths, ids = zip(*buffer)
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    buffer, num_tokens = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_tokens += len(chunk[-1])
        if num_tokens >= block_ids:
            yield concat_chunks(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield concat_chunks(buffer)


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
