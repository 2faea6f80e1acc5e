"""Exact edit-distance self-join that uses prefix filtering to avoid all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from hearthlake.operators.joins import null_safe_join
from hearthlake.session import materialize

CHARACTERS_PER_EDIT = 5
MAX_DIRECT_TEXTS = 16
_GRAM_LENGTH = 3


def find_similar_spellings(
    df: DataFrame, block_keys: Sequence[str], max_direct_texts: int = MAX_DIRECT_TEXTS
) -> DataFrame:
    """Find pairs of distinct, similarly spelled `text` values within each block.

    Two texts match if their Levenshtein distance is at most a fifth of the longer one's length.
    Returns one row per pair with the blocking keys, `longer`, `shorter` and `edit_distance`.

    Blocks of up to `max_direct_texts` texts are compared pairwise. In larger blocks, candidate
    pairs must share one of their rarest trigrams; this filter has no false negatives.
    """
    texts = df.select(*block_keys, "text").distinct()
    block_sizes = (
        texts.groupBy(*block_keys)
        .agg(count("*").alias("block_size"))
        .filter("block_size > 1")
    )
    texts = materialize(null_safe_join(texts, block_sizes, block_keys))
    is_large = col("block_size") > max_direct_texts

    signatures = texts.filter(~is_large).select(
        *block_keys, "text", array(lit("")).alias("grams")
    )
    if not texts.filter(is_large).isEmpty():
        signatures = signatures.unionByName(
            materialize(_sort_trigrams_by_frequency(texts.filter(is_large), block_keys))
        )

    length = F.length("text")
    longer = _explode_prefix_trigrams(
        signatures, block_keys, "longer", floor(length / CHARACTERS_PER_EDIT)
    )
    # The threshold depends on the longer text, so allow for the length that insertions add.
    shorter = _explode_prefix_trigrams(
        signatures, block_keys, "shorter", floor(length / (CHARACTERS_PER_EDIT - 1))
    )
    max_distance = f"CAST(length(longer) DIV {CHARACTERS_PER_EDIT} AS int)"
    length_diff = "length(longer) - length(shorter)"
    is_ordered = f"IF({length_diff} = 0, longer > shorter, {length_diff} > 0)"
    distance = expr(
        f"IF({is_ordered}, levenshtein(longer, shorter, {max_distance}), -1)"
    )
    return (
        # Force a sort-merge join: Spark's size estimates ignore the fan-out and favor a broadcast.
        null_safe_join(longer, shorter.hint("merge"), [*block_keys, "gram"])
        .select(
            *block_keys,
            "longer",
            "shorter",
            distance.cast("bigint").alias("edit_distance"),
        )
        .filter("edit_distance >= 0")
        .distinct()
    )


def _sort_trigrams_by_frequency(
    texts: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Return each text's distinct trigrams as `grams`, by ascending frequency within its block."""
    padding = lit(" " * (_GRAM_LENGTH - 1))
    starts = sequence(lit(1), F.length("text") + _GRAM_LENGTH - 1)
    gram_array = transform(
        starts, lambda start: substring("padded", start, _GRAM_LENGTH)
    )
    grams = texts.withColumn("padded", concat(padding, "text", padding)).select(
        *block_keys, "text", explode(array_distinct(gram_array)).alias("gram")
    )
    gram_counts = grams.groupBy(*block_keys, "gram").agg(count("*").alias("uses"))
    return (
        null_safe_join(grams, gram_counts, [*block_keys, "gram"])
        .groupBy(*block_keys, "text")
        .agg(sort_array(collect_list(struct("uses", "gram")))["gram"].alias("grams"))
    )


def _explode_prefix_trigrams(
    signatures: DataFrame, block_keys: Sequence[str], text_alias: str, max_edits: Column
) -> DataFrame:
    """Explode each text's rarest trigrams into join keys for candidate generation.

    An edit changes at most three trigrams, so every match shares at least one of the rarest
    3 * max_edits + 1 (Xiao, Wang and Lin, 2008).
    """
    prefix = F.slice("grams", 1, (max_edits * _GRAM_LENGTH + 1).cast("int"))
    return signatures.select(
        *block_keys, col("text").alias(text_alias), explode(prefix).alias("gram")
    )
