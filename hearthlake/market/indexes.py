"""Asking-price indexes that control for changes in the mix of homes for sale."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    exp,
    log,
    struct,
    when,
)

from hearthlake.functions import measures
from hearthlake.functions.dates import day_array
from hearthlake.operators.days import compare_captures, distinct_days, fill_missing_days
from hearthlake.schemas import DAY
from hearthlake.session import materialize, create_local_dataframe

# A price that more than halves or doubles between captures is treated as a data entry error.
PLAUSIBLE_RATIOS = (0.5, 2.0)


def matched_index(raw: DataFrame) -> DataFrame:
    """Compute a chained price index per state from listings priced in consecutive captures."""
    capture_dates = distinct_days(raw)
    priced_listings = raw.filter(measures.has_id() & measures.has_real_price())
    ratio = col("after") / col("before")
    log_ratio = log(when(ratio.between(*PLAUSIBLE_RATIOS), ratio))
    links = (
        compare_captures(
            priced_listings, capture_dates, ["state", "zpid"], col("price"), pick=F.min
        )
        .groupBy("state", DAY)
        .agg(count(log_ratio).alias("pairs"), avg(log_ratio).alias("log_link"))
    )
    log_index = F.sum("log_link").over(Window.partitionBy("state").orderBy(DAY))
    series = fill_missing_days(links, ["state"], capture_dates).fillna(0)
    return series.select(
        "state",
        DAY,
        "pairs",
        exp("log_link").alias("link_ratio"),
        (100 * exp(log_index)).alias("price_index"),
    )


def mix_adjusted_index(raw: DataFrame) -> DataFrame:
    """Compute a price-per-square-foot index per capture, adjusted for ZIP code and home type mix.

    Fits log price per square foot by least squares with capture and segment fixed effects. The
    segment effects are eliminated on the executors, leaving one equation per capture to solve
    exactly. The first capture is the base period (100). A capture not connected to it through
    shared segments is not comparable and gets a null index.
    """
    segment_cols = ["zipcode", "hometype"]
    log_unit_price = log(measures.price_per_square_ft("livingarea"))
    cells = materialize(
        raw.filter(measures.is_offer_with_area())
        .dropna(subset=segment_cols)
        .select(DAY, "zpid", *segment_cols, "price", "livingarea")
        .distinct()
        .groupBy(*segment_cols, DAY)
        .agg(count("*").alias("size"), F.sum(log_unit_price).alias("total"))
    )
    counts_by_day = dict(cells.groupBy(DAY).agg(F.sum("size")).collect())
    capture_dates = sorted(counts_by_day)
    capture_index = (array_position(day_array(capture_dates), col(DAY)) - 1).alias(
        "capture"
    )
    segments = cells.groupBy(*segment_cols).agg(
        collect_list(struct(capture_index, "size", "total")).alias("cells")
    )
    effects = (
        _solve(_normal_equations(segments, len(capture_dates))) if capture_dates else {}
    )
    rows = [
        (
            day,
            counts_by_day[day],
            100 * float(np.exp(effects[i])) if i in effects else None,
        )
        for i, day in enumerate(capture_dates)
    ]
    schema = f"{DAY} date, observations bigint, price_index double"
    return create_local_dataframe(raw.sparkSession, rows, schema)


def _normal_equations(segments: DataFrame, n_captures: int) -> np.ndarray:
    """Build the normal equations: one row per capture, with the right-hand side as last column."""

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        equations = np.zeros((n_captures, n_captures + 1))
        for batch in batches:
            cells = batch["cells"].flatten()
            indices = batch["cells"].value_parent_indices(), cells.field("capture")
            counts, totals = np.zeros((2, batch.num_rows, n_captures))
            counts[indices], totals[indices] = cells.field("size"), cells.field("total")
            shares = counts / counts.sum(axis=1, keepdims=True)
            equations[:, :-1] += np.diag(counts.sum(axis=0)) - shares.T @ counts
            equations[:, -1] += totals.sum(axis=0) - shares.T @ totals.sum(axis=1)
        nonzero_indices = np.flatnonzero(equations)
        yield pa.record_batch(
            {"position": nonzero_indices, "value": equations.flat[nonzero_indices]}
        )

    partial_sums = segments.select("cells").mapInArrow(
        accumulate_partition, "position bigint, value double"
    )
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    equations = np.zeros((n_captures, n_captures + 1))
    equations.flat[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return equations


def _solve(equations: np.ndarray) -> dict[int, float]:
    """Solve for the effects of captures connected to the first, whose effect is fixed at zero."""
    connected = [0]
    for capture in connected:
        connected += sorted(
            set(np.flatnonzero(equations[capture, :-1])) - set(connected)
        )
    free_indices = np.array(connected[1:], dtype=int)
    effects = np.linalg.solve(
        equations[np.ix_(free_indices, free_indices)], equations[free_indices, -1]
    )
    return dict(zip(connected, [0.0, *effects]))
