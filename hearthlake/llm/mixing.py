"""Weighted interleaving of document sources.

Each source is shuffled and split into fixed-size blocks. The mixture is a sequence of slots, each
assigned one block by the `pfair` scheduler, so in any prefix of the mixture every source deviates
from its exact share by less than one block.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from numbers import Real

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    first,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    xxhash64,
)

from hearthlake.functions.text import sql_name
from hearthlake.llm.pfair import deadline, build_pfair_schedule
from hearthlake.llm.tables import checkpoint_step, shuffle_partitions, text_or_empty
from hearthlake.operators.joins import MAX_BROADCAST_ROWS, null_safe_join
from hearthlake.session import create_local_dataframe

BLOCK_CHARS = 4096
# Weights are held on the driver and broadcast, which limits the number of sources.
MAX_SOURCES = MAX_BROADCAST_ROWS

Weights = Mapping[str | None, Real]


def compute_tempered_mixture(
    docs: DataFrame, exponent: float = 0.5, block_chars: int = BLOCK_CHARS
) -> tuple[dict[str | None, int], int]:
    """Compute weights and a slot count that downsample large sources so they do not dominate.

    Sources at or below the mean size are used once in full, however small. A source k times the
    mean size contributes k ** `exponent` times the mean.
    """
    sizes = docs.groupBy(_source()).agg(F.sum(_size())).take(MAX_SOURCES + 1)
    _check_source_count(len(sizes))
    mean = sum(size for _, size in sizes) / max(len(sizes), 1)
    block_counts = {
        source: math.ceil(min(size, mean * (size / mean) ** exponent) / block_chars)
        for source, size in sizes
    }
    return block_counts, sum(block_counts.values())


def schedule_documents(
    docs: DataFrame,
    weights: Weights,
    n_slots: int | None = None,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Schedule documents so that each `source` gets a share of characters given by `weights`.

    The mixture has `n_slots` slots, and an exhausted source restarts in a new `epoch`. By default
    the mixture ends just before any source would run out. A document's size is its length plus one
    separator, and it belongs to the block in which it starts. Long documents are not split: they
    also occupy the slots of the later blocks they span. Weights are never rounded.

    Returns one row per occurrence of a document: the input row as the struct `doc`, `selected`,
    `epoch`, `offset` (character offset in its source's stream), `block`, `release`, `deadline` and
    `slot`. Order by `slot` and `offset` to read the mixture. An unused document (past the end, or
    from a source with no positive weight) gets one row with `selected` false and a null schedule.

    Null is a valid source, and null text is treated as empty. The shuffle order depends on `seed`,
    id and text; ids may be null, and duplicate rows are adjacent. Empty input returns no rows.
    Weighted sources without documents are skipped and the others keep their ratios. Other columns
    are nested in `doc` to avoid name collisions.
    """
    if block_chars < 1 or min([n_slots or 0, *weights.values()]) < 0:
        raise ValueError(
            "block_chars must be positive, and no weight or n_slots may be negative"
        )
    _check_source_count(len(weights))
    # Keep input columns top-level under internal aliases so unused ones are pruned, not shuffled.
    aliases = {f"given_{index}": name for index, name in enumerate(docs.columns)}
    ranked_docs = _assign_rank_buckets(docs, aliases, seed)
    buckets = checkpoint_step(
        ranked_docs.groupBy("stretch")
        .agg(F.sum("size").alias("size"))
        .withColumn("source", col("stretch.source"))
        .withColumn(
            "start",
            _cumulative_size_before(Window.partitionBy("source").orderBy("stretch")),
        )
    )
    schedule = _schedule_blocks(buckets, weights, n_slots, block_chars)
    occurrences = _join_block_schedule(
        ranked_docs, buckets, schedule, block_chars
    ).select("*", inline_outer("turns"))
    return occurrences.select(
        struct(*(col(alias).alias(name) for alias, name in aliases.items())).alias(
            "doc"
        ),
        col("epoch").isNotNull().alias("selected"),
        "epoch",
        ((col("block") - col("own_block")) * block_chars + col("own_offset")).alias(
            "offset"
        ),
        *("block", "release", "deadline", "slot"),
    )


def mix_sources(
    docs: DataFrame, weights: Weights, n_slots: int | None = None, **options
) -> DataFrame:
    """Return the documents selected by `schedule_documents`, in order, with the input schema."""
    schedule = schedule_documents(docs, weights, n_slots, **options)
    return schedule.filter("selected").orderBy("slot", "offset").select("doc.*")


def _source() -> Column:
    return make_valid_utf8(col("source").cast("string")).alias("source")


def _size() -> Column:
    return length(text_or_empty()).cast("bigint") + 1


def _cumulative_size_before(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(running_window) - col("size")


def _check_source_count(count: int) -> None:
    if count > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")


def _to_integer_weights(weights: list[Real]) -> list[int]:
    """Scale weights to integers with exactly the same ratios, parsing floats as decimal strings."""
    rationals = [Fraction(str(weight)) for weight in weights]
    denominator = math.lcm(*(weight.denominator for weight in rationals))
    return [int(weight * denominator) for weight in rationals]


def _assign_rank_buckets(
    docs: DataFrame, aliases: Mapping[str, str], seed: int
) -> DataFrame:
    """Add each row's `size`, its `rank` in the shuffled source and its rank bucket (`stretch`).

    Running sums are computed within buckets and then across bucket totals, so no task needs more
    than one bucket of a source.
    """
    bucket_bits = shuffle_partitions(docs.sparkSession).bit_length() + 2
    rank = xxhash64(lit(seed), col("doc_id").cast("bigint"), text_or_empty())
    aliased_cols = [col(sql_name(name)).alias(alias) for alias, name in aliases.items()]
    ranked_docs = docs.select(
        *aliased_cols, _source(), _size().alias("size"), rank.alias("rank")
    )
    bucket = struct("source", shiftright("rank", 64 - bucket_bits).alias("number"))
    return ranked_docs.withColumn("stretch", bucket).drop("source")


def _schedule_blocks(
    buckets: DataFrame, weights: Weights, n_slots: int | None, block_chars: int
) -> DataFrame:
    """Return the slot assignments (`turns`, one per epoch) per used `source` and `own_block`."""
    spark = buckets.sparkSession
    weighted_rows = [(source,) for source, weight in weights.items() if weight]
    weighted_sources = broadcast(
        create_local_dataframe(spark, weighted_rows, "source string")
    )
    totals = buckets.groupBy("source").agg(F.sum("size"))
    sizes = dict(
        null_safe_join(totals, weighted_sources, ["source"], "left_semi").collect()
    )
    names = sorted(sizes, key=lambda source: (source is None, source))
    shares = _to_integer_weights([weights[source] for source in names])
    block_counts = [-(-sizes[source] // block_chars) for source in names]
    sources = create_local_dataframe(
        spark,
        zip(range(len(names)), names, block_counts),
        "source_number bigint, source string, n_blocks bigint",
    )

    def build_schedule(end: int) -> DataFrame:
        return build_pfair_schedule(spark, shares, end).join(
            broadcast(sources), "source_number"
        )

    if n_slots is None:
        total = sum(shares)
        exhaustion_deadlines = (
            deadline(block, share, total) for block, share in zip(block_counts, shares)
        )
        schedule = checkpoint_step(build_schedule(min(exhaustion_deadlines, default=0)))
        first_exhausted_slot = (
            schedule.filter("block = n_blocks").agg(F.min("slot")).first()[0]
        )
        schedule = schedule.filter(col("slot") < first_exhausted_slot)
    else:
        schedule = build_schedule(n_slots)
    assignment = expr(
        "struct(block div n_blocks AS epoch, block, release, deadline, slot)"
    )
    source_block = expr("block % n_blocks").alias("own_block")
    return schedule.groupBy("source", source_block).agg(
        collect_list(assignment).alias("turns")
    )


def _join_block_schedule(
    docs: DataFrame, buckets: DataFrame, schedule: DataFrame, block_chars: int
) -> DataFrame:
    """Add each row's `own_offset` and `own_block` within its source, and that block's `turns`.

    A row's block is only known after the shuffle by bucket. To avoid shuffling the text again for a
    join, each block adds a header row to the buckets it overlaps, sorted ahead of the documents.
    """
    block_range = expr(
        f"sequence(start div {block_chars}, (start + size - 1) div {block_chars})"
    )
    partitioned = buckets.repartition(shuffle_partitions(docs.sparkSession), "stretch")
    blocks = partitioned.select(
        "stretch", "source", "start", explode(block_range).alias("own_block")
    )
    # Force a sort-merge join: the optimizer estimates both sides from their small inputs and
    # would otherwise broadcast one.
    headers = null_safe_join(
        blocks, schedule.hint("merge"), ["source", "own_block"], "left"
    )

    bucket_window = Window.partitionBy("stretch").orderBy("rank", "size")
    block_window = Window.partitionBy("stretch", "own_block").orderBy("rank")
    return (
        docs.unionByName(headers, allowMissingColumns=True)
        .withColumn(
            "own_offset",
            first("start").over(bucket_window) + _cumulative_size_before(bucket_window),
        )
        .withColumn(
            "own_block", expr(f"coalesce(own_block, own_offset div {block_chars})")
        )
        .withColumn("turns", first("turns").over(block_window))
        .filter("rank IS NOT NULL")
    )
