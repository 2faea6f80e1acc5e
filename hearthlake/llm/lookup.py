"""Sharded lookup that joins every token in a corpus to a value computed once per distinct key.

The naive plan (explode, group by key, join back, regroup by document) needs three shuffles of one
row per token, many times the size of the text. This module pre-aggregates tokens instead:

1. Each block of documents deduplicates its tokens into keys and emits one packed request row per
   owning shard. It also emits its state (token positions) as one packed row keyed by its own id.
2. Each shard reads the requests from all blocks, computes each key's value once, and responds to
   each block.
3. The responses are joined to the block's state, which restores the values to text order.

A key is sent once per block regardless of its frequency, and shards stream their rows, so a task
holds only one block or one shard's distinct keys in memory. The shard count scales with text size.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hearthlake.llm.blocks import rows_to_batches, batches_to_rows, iter_text_blocks

TEXT_BYTES_PER_SHARD = 64 << 20
_MESSAGE_SCHEMA = pa.schema(
    {"address": pa.string(), "sender": pa.string(), "content": pa.binary()}
)


class Lookup(Protocol):
    """The three steps of a sharded lookup. Each must be deterministic, as tasks may be retried."""

    def ask(
        self, block: pa.RecordBatch, n_shards: int
    ) -> tuple[bytes, dict[int, bytes]]:
        """Return a block's serialized state and its requests by shard (at least one request)."""

    def open_shard(self, requests: Iterator[bytes]) -> Callable[[bytes], bytes]:
        """Consume all of a shard's requests and return a handler for a single block's request."""

    def finish(self, state: bytes, responses: list[bytes]) -> pa.RecordBatch:
        """Build a block's result from its state and its responses, in ascending shard order."""


def run_lookup(df: DataFrame, lookup: Lookup, schema: StructType | str) -> DataFrame:
    """Run a sharded lookup. All columns of `df` must be sortable, and `text` must be non-null."""
    text_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    target_shards = 4 * df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        min(target_shards, 2 + (text_bytes >> 20)),
        math.ceil(text_bytes / TEXT_BYTES_PER_SHARD),
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block_index, block in enumerate(iter_text_blocks(batches)):
            state, requests = lookup.ask(block, n_shards)
            checksum = xxhash.xxh3_64_hexdigest(b"".join(requests.values()))
            block_id = (
                f"block {TaskContext.get().partitionId()} {block_index} {checksum}"
            )
            yield block_id, None, state
            yield from (
                (f"{shard:09d}", block_id, keys) for shard, keys in requests.items()
            )

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (shard, pass_number), requests in groupby(
            batches_to_rows(batches), itemgetter(0, 1)
        ):
            if pass_number == 1:
                handler = lookup.open_shard(keys for *_, keys in requests)
            else:
                yield from (
                    (block_id, shard, handler(keys)) for *_, block_id, keys in requests
                )

    def build_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for state, responses in zip(*batch.columns):
                if not responses.is_valid:
                    raise RuntimeError(
                        "the input changed while lost tasks were run again"
                    )
                yield lookup.finish(state.as_py(), responses.as_py())

    def map_and_shuffle(input_df: DataFrame, step: Callable) -> DataFrame:
        mapped = input_df.mapInArrow(
            lambda batches: rows_to_batches(step(batches), _MESSAGE_SCHEMA),
            from_arrow_schema(_MESSAGE_SCHEMA),
        )
        return mapped.repartition(n_shards, "address")

    # Sort so that a retried task builds the same blocks even if its rows arrive in another order.
    messages = map_and_shuffle(df.sortWithinPartitions(*df.columns), build_requests)
    # Each branch selects its rows with `explode`. A filter would be pushed below the shuffle,
    # preventing the two branches from reusing the exchange.
    is_request = col("sender").isNotNull()
    passes = explode(when(is_request, array(lit(1), lit(2)))).alias("reading")
    requests = messages.select("address", passes, "sender", "content")
    sorted_responses = sort_array(collect_list(struct("sender", "content")))["content"]
    responses = (
        map_and_shuffle(
            requests.sortWithinPartitions("address", "reading"), handle_requests
        )
        .groupBy("address")
        .agg(sorted_responses.alias("answers"))
    )
    state = explode(when(~is_request, array("content")))
    blocks = messages.join(responses.hint("merge"), "address", "left").select(
        state, "answers"
    )
    return blocks.mapInArrow(build_results, schema)


def assign_shards(
    hashes: np.ndarray, n_shards: int
) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Return the key indices for each shard, and each key's index in the concatenated responses."""
    shards = (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    unique_shards, starts = np.unique(shards[order], return_index=True)
    response_idx = np.empty_like(order)
    response_idx[order] = np.arange(len(order))
    return (
        dict(zip(unique_shards.tolist() or [0], np.split(order, starts[1:]))),
        response_idx,
    )


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after grouping their bytes by significance."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").ravel().view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_integers` into a flat int64 array."""
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return np.stack(planes, axis=1).ravel().view(f"<u{width}").astype(np.int64)
