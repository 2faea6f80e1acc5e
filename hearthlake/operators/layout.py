"""Repartitioning that keeps partitioned writes parallel without producing many small files."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from hearthlake.operators.parcels import repartition_packed
from hearthlake.session import create_local_dataframe

SPAN_COLUMNS = ("span_start", "span_end")
TASK_COLUMN = "_task"
# Sorting this many listings takes about 400 MB of memory.
ROWS_PER_TASK = 600_000
# Lower bound on the target task size when splitting a span just to increase parallelism.
_MIN_ROWS_PER_TASK = 100_000
# Creating a file takes about as long as writing this many rows.
_ROWS_PER_FILE_CREATED = 3_000
# Compacting files smaller than this is worth a shuffle.
_MIN_ROWS_PER_FILE = 20_000
_BUCKETS = 256
_HASH_RANGE = 1 << 20
# Enough shuffle partitions that dates rarely collide. AQE coalesces small and splits large ones.
_SLOTS = 1024


def cluster_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by `column` to co-locate equal values, scaling the task count with data size."""
    return rows.hint("rebalance", _SLOTS, column)


def is_clustered(rows: DataFrame, column: str) -> bool:
    """Return whether the current partitioning can be written without creating many small files.

    Eagerly scans `column` only.
    """
    file_sizes_df = rows.groupBy(spark_partition_id(), column).count()
    num_files, num_values, num_rows = file_sizes_df.agg(
        count("*"), count_distinct(column), F.sum("count")
    ).head()
    return num_files <= num_values + (num_rows or 0) // _MIN_ROWS_PER_FILE


def deal_spans(
    rows: DataFrame,
    place: str,
    identity: Sequence[str],
    load: Column,
    packed: bool = False,
) -> DataFrame:
    """Repartition rows that have `SPAN_COLUMNS` into tasks of bounded load, and add `TASK_COLUMN`.

    Spark sizes tasks by compressed shuffle bytes, which underestimates rows that are exploded
    later or compress well. Here each row is weighted by `load`, the number of rows its task will
    hold for it. Small spans share a task. Large spans are split by the `place` column, or by
    `identity` within one `place` value. Rows with the same span, `place` and `identity` are always
    co-located. For `packed`, see `repartition_packed`.

    Loads are aggregated eagerly from a few columns. The date range bounds the collected result.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("_bucket", pmod(xxhash64(place), lit(_BUCKETS)))
    bucket_loads = defaultdict(dict)
    for start, end, bucket, bucket_load in (
        rows.groupBy(*SPAN_COLUMNS, "_bucket").agg(F.sum(load)).collect()
    ):
        bucket_loads[start, end][bucket] = bucket_load
    assignments, num_tasks = _assign_buckets_to_tasks(
        bucket_loads, spark.sparkContext.defaultParallelism
    )
    assignments = create_local_dataframe(
        spark, assignments, "span_start date, _bucket bigint, _at double, _size double"
    )
    hash_fraction = pmod(xxhash64(*identity), lit(_HASH_RANGE)) / _HASH_RANGE
    task_id = coalesce((col("_at") + col("_size") * hash_fraction).cast("int"), lit(0))
    rows = (
        rows.join(broadcast(assignments), ["span_start", "_bucket"], "left")
        .withColumn(TASK_COLUMN, task_id)
        .drop("_bucket", "_at", "_size")
    )
    if packed:
        return repartition_packed(rows, num_tasks, TASK_COLUMN, [place, *identity])
    return rows.repartitionById(num_tasks, TASK_COLUMN)


def _assign_buckets_to_tasks(
    bucket_loads: Mapping[tuple[date, date], Mapping[int, int]], num_cores: int
) -> tuple[list[tuple[date, int, float, float]], int]:
    """Assign each bucket a numeric interval, where task n covers [n, n + 1).

    Returns a (span start, bucket, position, length) tuple per bucket, and the number of tasks.
    """
    span_loads = {span: sum(buckets.values()) for span, buckets in bucket_loads.items()}
    span_costs = {
        (start, end): span_load + ((end - start).days + 1) * _ROWS_PER_FILE_CREATED
        for (start, end), span_load in span_loads.items()
    }
    task_capacity = min(
        ROWS_PER_TASK, max(_MIN_ROWS_PER_TASK, sum(span_costs.values()) // num_cores)
    )
    assignments = []
    num_tasks = 0
    remaining_capacity = 0
    for span, span_load in sorted(span_loads.items()):
        num_splits = math.ceil(span_load / task_capacity)
        if span_costs[span] > remaining_capacity:
            num_tasks = num_tasks + num_splits
            remaining_capacity = task_capacity
        remaining_capacity -= span_costs[span]
        cumulative_load = 0
        for bucket, bucket_load in sorted(bucket_loads[span].items()):
            position = num_tasks - num_splits + num_splits * cumulative_load / span_load
            assignments.append(
                (span[0], bucket, position, num_splits * bucket_load / span_load)
            )
            cumulative_load += bucket_load
    return assignments, max(num_tasks, 1)
