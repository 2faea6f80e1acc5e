"""Inventory forecasts per ZIP code.

A forecast is the last known count plus a mean-reversion term (the gap to the ZIP code's moving
average) and a momentum term (the latest change). The coefficients for each forecast step are
pooled across all ZIP codes, since a single ZIP code has too few captures to train on.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    greatest,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from hearthlake.functions.dates import on_days
from hearthlake.models.fitting import LinearModel, fit_linear_model
from hearthlake.operators.days import distinct_days, fill_missing_days
from hearthlake.schemas import DAY
from hearthlake.session import materialize

BASELINE_CAPTURES = 12
_REG_PARAM = 1e-3


def inventory_forecast(raw: DataFrame, horizon: int = 4) -> DataFrame:
    """Backtest on the last `horizon` captures, returning forecast and actual listing counts."""
    captures = distinct_days(raw)
    train_captures = captures[:-horizon]
    steps = materialize(explode_forecast_steps(supply_signals(raw, captures, horizon)))
    model = fit_supply_model(steps.filter(on_days(train_captures)), horizon)
    return steps.filter(col("origin").isin(train_captures[-1:])).select(
        "zipcode",
        DAY,
        "actual_listings",
        "last_known_listings",
        forecast_supply(model, horizon).alias("forecast_listings"),
    )


def supply_signals(raw: DataFrame, captures: Sequence[date], horizon: int) -> DataFrame:
    """Compute the count, signals and future counts (`ahead`) per ZIP code and `origin` capture."""
    counts = (
        raw.dropna(subset="zipcode")
        .groupBy("zipcode", DAY)
        .agg(count_distinct("zpid").alias("listings"))
    )
    zip_window = Window.partitionBy("zipcode").orderBy(DAY)
    listings = col("listings")
    moving_avg = avg(listings).over(zip_window.rowsBetween(1 - BASELINE_CAPTURES, 0))
    previous_count = coalesce(lag(listings).over(zip_window), listings)
    outcome = struct(DAY, listings.alias("actual_listings"))
    series = fill_missing_days(counts, ["zipcode"], captures).fillna(0)
    return series.select(
        "zipcode",
        col(DAY).alias("origin"),
        listings.alias("last_known_listings"),
        (moving_avg - listings).alias("below_usual"),
        (listings - previous_count).alias("latest_change"),
        (F.max(listings).over(zip_window) > 0).alias("was_seen"),
        collect_list(outcome).over(zip_window.rowsBetween(1, horizon)).alias("ahead"),
    )


def explode_forecast_steps(signals: DataFrame) -> DataFrame:
    """Explode to one row per origin and zero-based `step`, from each ZIP code's first listing."""
    return (
        signals.filter("was_seen")
        .select("*", posexplode("ahead").alias("step", "outcome"))
        .select("*", "outcome.*")
        .drop("was_seen", "ahead", "outcome")
    )


def fit_supply_model(steps: DataFrame, horizon: int) -> LinearModel:
    """Fit the change in listing count on the output of `explode_forecast_steps`.

    The model predicts zero change if the training data has no variation to fit.
    """
    train_df = steps.withColumns(
        {
            "label": col("actual_listings") - col("last_known_listings"),
            # Inverse-variance weighting: the variance of a count grows with the count.
            "weight": 1 / (col("last_known_listings") + 1),
        }
    )
    if train_df.filter(
        "label <> 0 AND (below_usual <> 0 OR latest_change <> 0)"
    ).isEmpty():
        return LinearModel()
    regression = LinearRegression(
        fitIntercept=False, regParam=_REG_PARAM, weightCol="weight"
    )
    return fit_linear_model(train_df, _features(horizon), regression)


def forecast_supply(model: LinearModel, horizon: int) -> Column:
    """Predict the listing count `step` + 1 captures after a `supply_signals` row."""
    return greatest(col("last_known_listings") + model.of(_features(horizon)), lit(0.0))


def _features(horizon: int) -> list[Column]:
    """Build step-by-signal interaction features so each step gets its own coefficients."""
    return [
        when(col("step") == step, col(signal)).otherwise(0.0)
        for step in range(horizon)
        for signal in ("below_usual", "latest_change")
    ]
