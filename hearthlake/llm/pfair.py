"""Interleaving of weighted sources with Pfair scheduling (Baruah et al., 1996).

Block j (zero-based) of a source with normalized weight w is released at slot floor(j / w) and is
due before slot ceil((j + 1) / w). Scheduling released blocks earliest-deadline-first meets every
deadline, so each source's block count in the first t slots differs from w * t by less than one.

Although that rule looks sequential, segments of slots can be scheduled in parallel given the blocks
pending at the start of each. Only a block that is *open* at that boundary (released before it and
due after it) can be pending, and each source has at most one. Open blocks have lower priority than
all blocks due earlier, so one is scheduled only when the backlog drops below the number of open
blocks. The backlog (releases minus slots) is independent of scheduling order, so the minimum
backlog since each open block's release determines which are still pending.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from hearthlake.llm.blocks import rows_to_batches, batches_to_rows
from hearthlake.llm.tables import shuffle_partitions

SEGMENT_SLOTS = 1 << 16
_LAST_SLOT = 2**63 - 1
_OPEN_BLOCKS_SCHEMA = pa.schema(
    dict.fromkeys(["segment", "source_number", "block", "low"], pa.int64())
)
_SCHEDULE_SCHEMA = pa.schema(
    dict.fromkeys(["slot", "source_number", "block", "release", "deadline"], pa.int64())
)


def build_pfair_schedule(
    spark: SparkSession,
    weights: Sequence[int],
    n_slots: int,
    segment_slots: int = SEGMENT_SLOTS,
) -> DataFrame:
    """Return one row per `slot` with its `source_number`, `block`, `release` and `deadline`.

    `weights` are positive integers of any size. Ties go to the lower source number, and the result
    does not depend on `segment_slots`. Returns no rows if there are no weights or no slots.
    """
    # Use at least one slot per source so that a segment has no more open blocks than slots.
    segment_size = max(segment_slots, len(weights))
    n_segments = _ceil_div(n_slots, segment_size) if weights else 0
    n_partitions = max(min(n_segments, shuffle_partitions(spark)), 1)
    broadcast_weights = spark.sparkContext.broadcast(list(weights))

    def map_segments(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for start, *args in batches_to_rows(batches):
                yield from func(
                    broadcast_weights.value,
                    range(start, min(start + segment_size, n_slots)),
                    *args
                )

        return df.mapInArrow(
            lambda batches: rows_to_batches(process_batches(batches), schema),
            from_arrow_schema(schema),
        )

    segments = spark.range(
        0, n_segments * segment_size, segment_size, n_partitions
    ).toDF("segment")
    block_window = Window.partitionBy("source_number", "block").orderBy("segment")
    open_blocks = (
        map_segments(segments, _open_blocks, _OPEN_BLOCKS_SCHEMA)
        .withColumn("low", F.min("low").over(block_window))
        .groupBy("segment")
        .agg(
            sort_array(collect_list(array("low", "source_number", "block"))).alias(
                "open"
            )
        )
    )
    initial_states = segments.join(open_blocks.hint("merge"), "segment", "left")
    return map_segments(
        initial_states.repartition(n_partitions, "segment"),
        _schedule_segment,
        _SCHEDULE_SCHEMA,
    )


def deadline(block: int, weight: int, total_weight: int) -> int:
    """Return the slot before which a source's block must be scheduled."""
    return _ceil_div((block + 1) * total_weight, weight)


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _releases_by_slot(
    weights: list[int], slots: range
) -> list[list[tuple[int, int, int]]]:
    """Return the blocks released at each slot as (deadline, source, block) tuples."""
    total_weight = sum(weights)
    releases = [[] for _ in slots]
    for source, weight in enumerate(weights):
        start_block, end_block = (
            _ceil_div(slot * weight, total_weight) for slot in (slots.start, slots.stop)
        )
        for block in range(start_block, end_block):
            entry = deadline(block, weight, total_weight), source, block
            releases[block * total_weight // weight - slots.start].append(entry)
    return releases


def _open_blocks(weights: list[int], slots: range) -> Iterator[tuple]:
    """Yield each block open after a segment, with the segment's minimum backlog since release."""
    total_weight = sum(weights)
    initial_backlog = (
        sum(_ceil_div(slots.start * weight, total_weight) for weight in weights)
        - slots.start
    )
    backlog_deltas = list(
        accumulate(len(released) - 1 for released in _releases_by_slot(weights, slots))
    )
    suffix_mins = list(accumulate(reversed(backlog_deltas), min))[::-1]
    for source, weight in enumerate(weights):
        block, is_open = divmod(slots.stop * weight, total_weight)
        if is_open:
            release_offset = max(block * total_weight // weight - slots.start, 0)
            yield slots.stop, source, block, initial_backlog + suffix_mins[
                release_offset
            ]


def _schedule_segment(
    weights: list[int], slots: range, inherited: list | None
) -> Iterator[tuple]:
    """Schedule one segment earliest-deadline-first.

    `inherited` holds the blocks open at the segment's start, sorted by ascending minimum backlog.
    """
    total_weight = sum(weights)
    pending = []
    for min_backlog, source, block in inherited or ():
        heapq.heappush(
            pending, (deadline(block, weights[source], total_weight), source, block)
        )
        if len(pending) > min_backlog:
            heapq.heappop(pending)
    for slot, released in zip(slots, _releases_by_slot(weights, slots)):
        for entry in released:
            heapq.heappush(pending, entry)
        deadline_slot, source, block = heapq.heappop(pending)
        yield slot, source, block, block * total_weight // weights[source], min(
            deadline_slot, _LAST_SLOT
        )
