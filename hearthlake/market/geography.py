"""Price hotspot detection across city boundaries and spatial smoothing for sparse ZIP codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
)

from hearthlake.functions.geo import has_position, map_cell
from hearthlake.functions.measures import is_offer_with_area, price_per_square_ft
from hearthlake.operators.components import connected_components
from hearthlake.operators.medians import exact_medians, overall_median
from hearthlake.operators.neighbours import grid_cell_key, explode_cells_in_radius
from hearthlake.operators.ranking import get_latest_listings
from hearthlake.session import materialize

_CHECKPOINT_INTERVAL = 5


def price_hotspots(raw: DataFrame, cells_per_degree: int = 32) -> DataFrame:
    """Cluster adjacent grid cells whose median price per square foot exceeds the overall median.

    Returns one row per such cell, with its hotspot's lowest-numbered cell and cell count.
    """
    geolocated = raw.filter(is_offer_with_area() & has_position())
    listings = materialize(
        get_latest_listings(geolocated, "price", "livingarea", "latitude", "longitude")
        .withColumns(map_cell(cells_per_degree))
        .select("cell_y", "cell_x", price_per_square_ft("livingarea").alias("rate"))
    )
    unit_price = col("rate")
    cells = exact_medians(
        listings,
        ["cell_y", "cell_x"],
        {"cell_median": unit_price},
        count("*").alias("listings"),
    )

    # Cell ids are row-major. A padding column prevents adjacency from wrapping between rows.
    y_offset = 90 * cells_per_degree
    x_offset = 180 * cells_per_degree
    row_width = 360 * cells_per_degree + 2
    is_above_median = col("cell_median") > lit(overall_median(listings, unit_price))
    hotspot_cells = materialize(cells.filter(is_above_median)).withColumn(
        "cell", (col("cell_y") + y_offset) * row_width + col("cell_x") + x_offset
    )
    forward_neighbours = array(
        *(
            col("cell") + offset
            for offset in (1, row_width - 1, row_width, row_width + 1)
        )
    )
    edges = hotspot_cells.select(
        col("cell").alias("one"), explode(forward_neighbours).alias("other")
    ).join(hotspot_cells.select(col("cell").alias("other")), "other", "left_semi")
    return connected_components(hotspot_cells, "cell", edges).select(
        *cells.columns,
        expr(f"component DIV {row_width} - {y_offset}").alias("hotspot_y"),
        expr(f"component % {row_width} - {x_offset}").alias("hotspot_x"),
        col("component_size").alias("hotspot_cells"),
    )


def smooth_zip_prices(
    raw: DataFrame,
    zip_areas: DataFrame,
    radius_degrees: float = 0.2,
    neighbour_weight: float = 10,
    n_iterations: int = 20,
) -> DataFrame:
    """Estimate price per square foot for every ZIP code, using neighbours where offers are sparse.

    Estimates are initialized to the overall median. Each iteration takes a weighted average of a
    ZIP code's own median and its neighbours' mean estimate, which counts as `neighbour_weight`
    offers. Neighbours have centroids within `radius_degrees` in both latitude and longitude.
    """
    offers = materialize(
        raw.filter(is_offer_with_area())
        .select("zpid", col("zipcode").alias("zip_code"), "price", "livingarea")
        .distinct()
        .join(zip_areas, "zip_code", "left_semi")
        .select("zip_code", price_per_square_ft("livingarea").alias("rate"))
    )
    unit_price = col("rate")
    initial_price = lit(overall_median(offers, unit_price)).cast("double")
    zip_medians = exact_medians(
        offers, ["zip_code"], {"own_median": unit_price}, count("*").alias("offers")
    )
    neighbours = _find_neighbours(zip_areas, radius_degrees)
    estimates = materialize(
        zip_areas.select("zip_code")
        .join(zip_medians, "zip_code", "left")
        .join(neighbours, "zip_code", "left")
        .fillna({"offers": 0})
    ).withColumn("smoothed_price", initial_price)

    for iteration in range(n_iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            estimates = materialize(estimates)
        estimates = _run_smoothing_pass(estimates, initial_price, neighbour_weight)
    return estimates.select("zip_code", "offers", "own_median", "smoothed_price")


def _find_neighbours(zip_areas: DataFrame, radius: float) -> DataFrame:
    """Collect each ZIP code's neighbours into `listeners`, an array bounded by ZIP code density."""
    centroids = zip_areas.select("zip_code", "latitude", "longitude").dropna()
    point = [col("latitude"), col("longitude")]
    # Pad the radius slightly so that floating-point error cannot exclude a neighbour.
    cell_size = radius * 1.01
    grid_index = centroids.select(
        grid_cell_key(point, cell_size).alias("cell"), struct("*").alias("other")
    )
    return (
        explode_cells_in_radius(centroids, point, cell_size, cell_size)
        .join(grid_index, "cell")
        .filter("zip_code <> other.zip_code")
        .filter(F.abs(col("latitude") - col("other.latitude")) <= radius)
        .filter(F.abs(col("longitude") - col("other.longitude")) <= radius)
        .groupBy("zip_code")
        .agg(collect_list("other.zip_code").alias("listeners"))
    )


def _run_smoothing_pass(
    estimates: DataFrame, initial_price: Column, weight: float
) -> DataFrame:
    """Run one message-passing iteration in a single shuffle.

    Each ZIP code sends its estimate to its neighbours and its static attributes to itself.
    """
    messages = estimates.selectExpr(
        "posexplode(concat(array(zip_code), coalesce(listeners, array()))) AS (slot, recipient)",
        "struct(offers, own_median, listeners) AS facts",
        "smoothed_price",
    )
    aggregated = messages.groupBy(col("recipient").alias("zip_code")).agg(
        expr("first(facts) FILTER (WHERE slot = 0) AS facts"),
        expr("avg(smoothed_price) FILTER (WHERE slot > 0) AS nearby"),
    )
    n_offers = col("facts.offers")
    neighbour_mean = coalesce("nearby", initial_price)
    weighted_mean = (n_offers * col("facts.own_median") + weight * neighbour_mean) / (
        n_offers + weight
    )
    return aggregated.select(
        "zip_code",
        "facts.*",
        coalesce(weighted_mean, neighbour_mean).alias("smoothed_price"),
    )
