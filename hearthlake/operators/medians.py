"""Exact medians for groups of any size.

The median is defined as the value at position ceil(n / 2) of the n ascending non-null values.

Spark's exact percentile buffers all distinct values of a group in one task. For large groups, a
quantile sketch first finds bounds guaranteed to contain the median. Clamping values to those
bounds preserves the median and leaves only about sqrt(n) distinct values to buffer. This is the
two-pass selection algorithm of Munro and Paterson (1980).
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    percentile_approx,
    signum,
)

from hearthlake.functions.measures import clamp
from hearthlake.operators.joins import broadcast_if_small, null_safe_join

MAX_DIRECT_ROWS = 50_000
# Bands are 0.001 wide on a log scale, so 1.5 million of them cover all doubles.
_BANDS_PER_LOG_UNIT = 1000


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_exprs: Mapping[str, Column],
    *aggregates: Column,
    max_direct_rows: int = MAX_DIRECT_ROWS,
) -> DataFrame:
    """Group by `keys` and compute `aggregates` plus the exact median of each named expression.

    Group sizes are computed eagerly and the input is scanned up to three times in total, so
    materialize it first if it is expensive to recompute.
    """
    is_large = col("group_rows") > max_direct_rows
    group_size = count("*").alias("group_rows")
    large_groups_df = df.groupBy(*keys).agg(group_size).filter(is_large)
    num_large_groups, max_group_size = large_groups_df.agg(
        count("*"), F.max("group_rows")
    ).first()

    value_cols = {name: f"{name}_value" for name in value_exprs}
    df = df.withColumns(
        {value_cols[name]: value for name, value in value_exprs.items()}
    )
    if num_large_groups:
        bounds_exprs = [
            _bounds(value, max_group_size).alias(f"{value}_bounds")
            for value in value_cols.values()
        ]
        bounds_df = df.groupBy(*keys).agg(group_size, *bounds_exprs).filter(is_large)
        df = null_safe_join(
            df, broadcast_if_small(bounds_df, num_large_groups), keys, "left"
        )
        for value in value_cols.values():
            bounds = col(f"{value}_bounds")
            df = df.withColumn(value, clamp(col(value), bounds[0], bounds[1]))
    median_exprs = [_median(value).alias(name) for name, value in value_cols.items()]
    return df.groupBy(*keys).agg(*aggregates, *median_exprs)


def weighted_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return the keys and exact weighted `median` of each group that has a non-null value.

    Cumulative weights over narrow value bands locate the band containing the median, so only that
    band's distinct values need to be sorted.
    """
    band = floor(signum(value_col) * log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT)
    df = df.dropna(subset=value_col).select(
        *keys, value_col, weight_col, band.alias("band")
    )
    group_window = Window.partitionBy(*keys)
    median_rank = call_function("div", F.sum("held").over(group_window) + 1, lit(2))
    preceding_weight = F.sum("held").over(group_window.orderBy("band")) - col("held")
    median_bands_df = (
        df.groupBy(*keys, "band")
        .agg(F.sum(weight_col).alias("held"))
        .withColumn("position", median_rank - preceding_weight)
        .filter("position BETWEEN 1 AND held")
    )
    return (
        null_safe_join(df, median_bands_df.drop("held"), [*keys, "band"])
        .groupBy(*keys, "position", col(value_col).alias("median"))
        .agg(F.sum(weight_col).alias("held"))
        .withColumn("reached", F.sum("held").over(group_window.orderBy("median")))
        .filter("position BETWEEN reached - held + 1 AND reached")
        .select(*keys, "median")
    )


def overall_median(
    df: DataFrame, value: Column, max_direct_rows: int = MAX_DIRECT_ROWS
) -> float | None:
    """Return the exact median over all rows, or None if there are no non-null values."""
    values_df = df.select(value.alias("value"))
    row_count = values_df.count()
    if row_count > max_direct_rows:
        bounds = values_df.agg(_bounds("value", row_count)).first()[0]
        if bounds is None:
            return None
        values_df = values_df.withColumn("value", clamp(col("value"), *bounds))
    return values_df.agg(_median("value")).first()[0]


def _median(value_col: str) -> Column:
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value_col})")


def _bounds(value_col: str, group_size: int) -> Column:
    """Return lower and upper bounds on the median, with a margin of 3x the sketch's error."""
    accuracy = max(100, 2 * math.isqrt(group_size))
    margin = 3 / accuracy
    return percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
