"""Batched lookups from documents into a data structure that is too large to broadcast.

The corpus is split into blocks of a few megabytes and the lookup structure into shards. A block sends each shard one
request with packed arrays of probes, and receives one packed array of results in the same order, so neither texts nor
positions are shuffled with a probe. Blocks follow the existing input partitioning, and a block looks up each key only
once, so skewed ids, texts or keys cannot produce an oversized task.

The number of requests never exceeds the number of probes, but requests get smaller as the shard count grows. The
default block and shard sizes suit tasks with a few hundred megabytes of memory; for a corpus of many terabytes,
increase both as far as task memory allows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from docloom.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    pack_segments,
    iter_slices,
)
from docloom.llm.columns import doc_id_sort_key, sanitize_text
from docloom.session import materialize

BLOCK_BYTES = 4 << 20
RESPONSE_SCHEMA = "block bigint, shard int, answers binary"
# Parquet options for multi-megabyte rows. By default, the writer buffers 100 rows before checking their size.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Block:
    """A batch of documents with non-null ``id`` and ``text`` columns, followed by the caller's passthrough columns."""

    number: int
    rows: pa.RecordBatch

    @classmethod
    def unpack(cls, packed: pa.Table | pa.RecordBatch) -> "Block":
        reader = pa.ipc.open_stream(
            packed["rows"][0].as_buffer(),
            options=pa.ipc.IpcReadOptions(use_threads=False),
        )
        return cls(packed["block"][0].as_py(), reader.read_next_batch())

    def pack(self) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, self.rows.schema, options=options) as writer:
            writer.write_batch(self.rows)
        size = pc.sum(pc.binary_length(self.texts)).as_py()
        return pa.record_batch(
            {
                "block": [self.number],
                "text_bytes": [size],
                "rows": [sink.getvalue().to_pybytes()],
            }
        )

    @property
    def ids(self) -> np.ndarray:
        return self.rows["id"].to_numpy()

    @property
    def texts(self) -> pa.Array:
        return self.rows["text"]


class ShardRouter:
    """Routes a block's probes to shards by the upper 32 bits of each probe's 64-bit hash."""

    def __init__(self, block: Block, hashes: np.ndarray, shard_count: int):
        shards = (((hashes >> 32) * shard_count) >> 32).astype(
            np.min_scalar_type(shard_count)
        )
        self._block = block.number
        self._order = np.argsort(shards, kind="stable")
        runs = pc.run_end_encode(shards[self._order])
        self._shards = runs.values.to_numpy()
        self._sizes = np.diff(runs.run_ends, prepend=0)

    def messages(self, **probes: np.ndarray) -> pa.Table:
        """Build one request row per target shard, containing that shard's slice of each probe array."""
        columns = {
            "block": np.full(len(self._shards), self._block),
            "shard": self._shards.astype(np.int32),
        }
        packed = {
            name: pack_segments(values[self._order], lengths_to_offsets(self._sizes))
            for name, values in probes.items()
        }
        return pa.table(columns | {"size": self._sizes} | packed)

    def answers(self, responses: pa.Table, dtype) -> np.ndarray:
        """Return the shards' results in the original probe order."""
        results = np.empty(len(self._order), dtype)
        results[self._order] = received(responses.sort_by("shard"), "answers", dtype)
        return results


def message_schema(*probes: str) -> str:
    return ", ".join(
        ["block bigint, shard int, size bigint", *(f"{name} binary" for name in probes)]
    )


def received(messages: pa.Table, column: str, dtype) -> np.ndarray:
    """Concatenate the packed arrays in one column of ``messages``."""
    return flatten_bytes(messages[column].combine_chunks())[0].view(dtype)


def build_responses(requests: pa.Table, results: np.ndarray) -> pa.Table:
    """Pack a shard's ``results``, one per received probe, into response rows for the requesting blocks."""
    packed = pack_segments(results, lengths_to_offsets(requests["size"].to_numpy()))
    return requests.select(["block", "shard"]).append_column("answers", packed)


@dataclass(frozen=True)
class Blocks:
    """A corpus materialized as blocks in shared storage, so that every pass and retry reads the same blocks."""

    packed: DataFrame
    columns: StructType
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"], block_bytes)
            )
            for block_id, rows in enumerate(
                chunks, TaskContext.get().partitionId() << 32
            ):
                yield Block(block_id, rows).pack()

        passthrough_schema = docs.drop("text").schema
        rows = (
            docs.select(doc_id_sort_key(), sanitize_text(), "*")
            .drop("text")
            .toDF("id", "text", *_positional_schema(passthrough_schema).names)
        )
        packed = materialize(
            rows.mapInArrow(
                pack_blocks, "block bigint, text_bytes bigint, rows binary"
            ),
            **LARGE_ROW_WRITE_OPTIONS,
        )
        return cls(
            packed.drop("text_bytes"),
            passthrough_schema,
            packed.agg(F.sum("text_bytes")).first()[0] or 0,
        )

    def shard_count(self, shard_bytes: int) -> int:
        """Return the number of shards needed for each to cover at most ``shard_bytes`` of text."""
        return max(1, math.ceil(self.text_bytes / shard_bytes))

    def ask(
        self, build_requests: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``build_requests`` to each block and return the request rows."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from build_requests(
                        Block.unpack(batch.slice(row, 1))
                    ).to_batches()

        return self.packed.mapInArrow(map_blocks, schema)

    def hear(
        self,
        responses: DataFrame,
        handler: Callable[[Block, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup each block with its responses and return the rows that ``handler`` produces."""
        cogrouped = self.packed.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda packed, block_responses: handler(
                Block.unpack(packed), block_responses
            ),
            schema,
        )

    def rewrite(
        self,
        responses: DataFrame,
        transform: Callable[[Block, pa.Table], dict],
        schema: str,
    ) -> DataFrame:
        """Add or replace the columns in ``schema``, including ``text``, with those ``transform`` returns by name."""
        added_schema = StructType.fromDDL(schema)
        passthrough_schema = _positional_schema(self.columns)
        passthrough_indices = [
            i
            for i, name in enumerate(self.columns.names)
            if name.lower() not in added_schema.names
        ]
        output_schema = StructType(
            [*(passthrough_schema[i] for i in passthrough_indices), *added_schema]
        )
        arrow_schema = to_arrow_schema(output_schema)
        added_fields = list(to_arrow_schema(added_schema))

        def transform_block(block: Block, block_responses: pa.Table) -> pa.Table:
            computed = transform(block, block_responses)
            passthrough = block.rows.columns[2:]
            columns = [
                *(passthrough[i] for i in passthrough_indices),
                *(pa.array(computed[f.name], f.type) for f in added_fields),
            ]
            return pa.table(columns, schema=arrow_schema)

        return self.hear(responses, transform_block, output_schema).toDF(
            *(self.columns.names[i] for i in passthrough_indices), *added_schema.names
        )


def _positional_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(schema)]
    )
