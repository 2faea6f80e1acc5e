"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

MAX_BROADCAST_ROWS = 200_000


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping only the left side's key columns.

    Null-safe join keys also give each side its own shuffle, not shared with any adjacent
    aggregation. Adaptive query execution (AQE) needs this plan shape to split a skewed key across
    tasks. It broadcasts `right_df` instead when its runtime size is small enough.
    """
    key_aliases = {key: f"group_key_{index}" for index, key in enumerate(keys)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
