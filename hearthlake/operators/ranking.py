"""Top-row selection per group. Map-side reduction avoids shuffling large groups in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hearthlake.functions.measures import has_id
from hearthlake.schemas import DAY


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key with its lexicographically greatest `order_by` values. Nulls rank lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("best"))
        .select(*keys, "best.*")
    )


def get_latest_listings(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one row per listing from its latest capture, breaking ties by `columns` in order."""
    return max_row_per_key(raw.filter(has_id()), ["zpid"], [DAY, *columns])


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    # Filter on the row number before casting it, so Spark can apply the limit before the shuffle.
    top_n_df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
    return top_n_df.withColumn(rank_col, col(rank_col).cast("bigint"))
