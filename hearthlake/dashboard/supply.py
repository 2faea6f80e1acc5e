"""Listing supply by price band, home type, price per square foot, map cell and lot size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from hearthlake.functions import measures
from hearthlake.functions.geo import has_position, map_cell
from hearthlake.operators.medians import exact_medians
from hearthlake.operators.ranking import get_latest_listings, top_n_per_group
from hearthlake.schemas import DAY, HOME_TYPES
from hearthlake.session import materialize


def price_distribution(panel: DataFrame, band_width: float = 50_000) -> DataFrame:
    """Compute each market's daily price histogram. Null prices sort last in `cumulative_share`."""
    if band_width <= 0:
        raise ValueError("band_width must be positive")
    market_window = Window.partitionBy(DAY, "city", "zip_code")
    market_total = F.sum("total_listings").over(market_window)
    running_total = F.sum("total_listings").over(
        market_window.orderBy(asc_nulls_last("band_start"))
    )
    remainder = col("price") % band_width
    band_start = col("price") - remainder - when(remainder < 0, band_width).otherwise(0)
    return (
        panel.groupBy(DAY, "city", "zip_code", band_start.alias("band_start"))
        .agg(count("*").alias("total_listings"))
        .withColumn("market_share", col("total_listings") / market_total)
        .withColumn("cumulative_share", running_total / market_total)
    )


def home_type_mix(panel: DataFrame) -> DataFrame:
    """Count listings per day and city, pivoted to one column per home type."""
    home_type = col("home_type")
    return (
        panel.filter(measures.has_id())
        .select(DAY, "city", "zpid", "home_type")
        .distinct()
        .groupBy(DAY, "city")
        .agg(
            *(count_if(home_type == name).alias(name.lower()) for name in HOME_TYPES),
            count_if(home_type.isNull() | ~home_type.isin(*HOME_TYPES)).alias(
                "other_types"
            ),
            count("*").alias("total_listings"),
        )
    )


def best_value_listings(
    panel: DataFrame, min_bedrooms: int = 3, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` family homes for sale by lowest price per square foot, per day and city."""
    candidates = panel.filter(
        measures.has_id()
        & measures.has_real_price()
        & (col("home_status") == "FOR_SALE")
        & (col("bedrooms") >= min_bedrooms)
        & (col("living_area") > 0)
    ).withColumn("price_per_square_ft", measures.price_per_square_ft())
    deduplicated = (
        candidates.groupBy(DAY, "city", "zpid")
        .agg(F.min(struct("price_per_square_ft", "price", "living_area")).alias("best"))
        .select(DAY, "city", "zpid", "best.*")
    )
    ranked = top_n_per_group(
        deduplicated,
        [DAY, "city"],
        ["price_per_square_ft", "zpid"],
        top_n,
        "value_rank",
    )
    return ranked.select(
        DAY, "city", "value_rank", "zpid", "price", "living_area", "price_per_square_ft"
    )


def map_grid(raw: DataFrame, zoom_levels: Sequence[int] = (2, 8, 32)) -> DataFrame:
    """Compute listing count and median price per map cell. Zoom levels are in cells per degree."""
    listings = get_latest_listings(
        raw.filter(has_position()), "price", "latitude", "longitude"
    )
    cells = (
        materialize(listings)
        .withColumn(
            "cells_per_degree", explode(lit(list(zoom_levels)).cast("array<bigint>"))
        )
        .withColumns(map_cell(col("cells_per_degree")))
    )
    return exact_medians(
        cells,
        ["cells_per_degree", "cell_y", "cell_x"],
        {"median_price": col("price")},
        count("*").alias("listings"),
    )


def lot_size_by_unit(raw: DataFrame) -> DataFrame:
    """Compute each market's median lot size in acres, and the curated metric that ignores units."""
    market_keys = [DAY, "city", "zipcode"]
    unit = measures.lot_unit()
    acres_from_sqft = measures.lot_acres("lotareavalue")
    acres = when(unit == "acres", col("lotareavalue")).when(
        unit == "sqft", acres_from_sqft
    )
    lots = raw.select(*market_keys, "zpid", "lotareavalue", "lotareaunit").distinct()
    return exact_medians(
        materialize(lots.select(*market_keys, "lotareavalue", acres.alias("acres"))),
        market_keys,
        {"median_acres": col("acres"), "median_ignoring_unit": acres_from_sqft},
        count("acres").alias("sized_lots"),
        (count("lotareavalue") - count("acres")).alias("unknown_unit_lots"),
    )
