"""Standardization of the two columns that define a market: city name and ZIP code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    lpad,
    struct,
    substring_index,
    trim,
    when,
)

from hearthlake.functions.geo import (
    to_cartesian,
    great_circle_km,
    has_valid_coordinates,
)
from hearthlake.functions.text import normalize_city, is_blank
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.neighbours import grid_cell_key, explode_cells_in_radius
from hearthlake.session import materialize

MAX_REPAIR_KM = 25.0
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def canonical_cities(raw: DataFrame) -> DataFrame:
    """Map each spelling of a city to the variant used by the most listings in its state."""
    spellings = (
        raw.filter(~is_blank("city"))
        .groupBy("state", "city")
        .agg(count_distinct("zpid").alias("listings"))
        .withColumn("folded", normalize_city("city"))
    )
    canonical_names = spellings.groupBy("state", "folded").agg(
        F.min(struct(-col("listings"), "city"))["city"].alias("canonical_city")
    )
    return null_safe_join(spellings, canonical_names, ["state", "folded"]).drop(
        "folded"
    )


def repair_zip_codes(
    raw: DataFrame, zip_areas: DataFrame, max_km: float = MAX_REPAIR_KM
) -> DataFrame:
    """Propose a known ZIP code for each listing whose code is missing or unrecognized.

    The text is normalized first, which fixes ZIP+4 codes and dropped leading zeros. The fallback
    is the nearest ZIP centre within `max_km`. `repaired_by` is `text`, `nearest` or `none`.
    """
    known_zips = zip_areas.select("zip_code")
    digits = trim(substring_index("zipcode", "-", 1))
    padded_zip = when(digits.rlike(r"\A[0-9]{1,5}\z"), lpad(digits, 5, "0"))
    unmatched = (
        raw.select("zpid", "zipcode", *_COORDINATE_COLUMNS)
        .join(known_zips, col("zipcode") == col("zip_code"), "left_anti")
        .distinct()
        .join(known_zips.toDF("from_text"), padded_zip == col("from_text"), "left")
    )
    points = (
        unmatched.filter(isnull("from_text") & has_valid_coordinates())
        .select(*_COORDINATE_COLUMNS)
        .distinct()
    )
    nearest_zips = _nearest_centres(points, zip_areas, max_km)
    repaired_by = (
        when(isnotnull("from_text"), "text")
        .when(isnotnull("nearest"), "nearest")
        .otherwise("none")
    )
    return null_safe_join(unmatched, nearest_zips, _COORDINATE_COLUMNS, "left").select(
        "zpid",
        "zipcode",
        *_COORDINATE_COLUMNS,
        coalesce("from_text", "nearest").alias("repaired_zip"),
        repaired_by.alias("repaired_by"),
    )


def with_repaired_places(raw: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Apply canonical city names and ZIP code repairs to raw rows; unresolved values are null."""
    cities = materialize(canonical_cities(raw).drop("listings"))
    # A repair depends only on the ZIP text and coordinates, so null out zpid to deduplicate.
    locations = raw.select(
        "zipcode", *_COORDINATE_COLUMNS, lit(None).cast("bigint").alias("zpid")
    )
    repairs = materialize(repair_zip_codes(locations, zip_areas).drop("zpid"))
    with_cities = null_safe_join(raw, cities, ["state", "city"], "left")
    zip_code = expr("IF(repaired_by IS NULL, zipcode, repaired_zip)")
    return (
        null_safe_join(with_cities, repairs, ["zipcode", *_COORDINATE_COLUMNS], "left")
        .withColumns({"city": col("canonical_city"), "zipcode": zip_code})
        .drop("canonical_city", "repaired_zip", "repaired_by")
    )


def _nearest_centres(
    points: DataFrame, zip_areas: DataFrame, max_km: float
) -> DataFrame:
    """Find each point's `nearest` ZIP code, joining on grid cell to compare only nearby centres."""
    radius_km = float(max_km)
    centres = explode_cells_in_radius(
        zip_areas.dropna(subset=_COORDINATE_COLUMNS),
        to_cartesian(),
        radius_km,
        radius_km,
    )
    return (
        points.withColumn("cell", grid_cell_key(to_cartesian(), radius_km))
        .join(
            centres.select(
                "cell", "zip_code", struct(*_COORDINATE_COLUMNS).alias("centre")
            ),
            "cell",
        )
        .withColumn("km", great_circle_km(struct(*_COORDINATE_COLUMNS), col("centre")))
        .filter(col("km") <= radius_km)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min(struct("km", "zip_code"))["zip_code"].alias("nearest"))
    )
