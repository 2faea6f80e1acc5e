"""Search area filters and audits.

A search specifies a bounding box and regions, but the service also returns listings outside them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    exists,
    isnull,
    struct,
)

from hearthlake.functions.geo import in_box
from hearthlake.operators.joins import null_safe_join
from hearthlake.schemas import DAY, record_fields
from hearthlake.sources.pages import CAPTURE_KEYS, get_latest_valid_records

_BOUNDING_BOX_FIELDS = ("south", "north", "west", "east")


class SearchArea(NamedTuple):
    """A bounding box in degrees, and the IDs of the regions selected within it."""

    south: float
    north: float
    west: float
    east: float
    regions: tuple[int, ...]


# The bounding box and three regions of the recurring weekly search.
DEFAULT_SEARCH_AREA = SearchArea(
    south=40.216172776295814,
    north=41.86092787686419,
    west=-82.14587411328125,
    east=-79.45971688671875,
    regions=(2399, 2905, 2583),
)


def filter_to_search_area(
    raw: DataFrame, zip_areas: DataFrame, area: SearchArea = DEFAULT_SEARCH_AREA
) -> DataFrame:
    """Return the raw rows inside the area's bounding box with a ZIP code in one of its regions."""
    regions = _zip_regions(zip_areas).filter(col("region_id").isin(list(area.regions)))
    return (
        raw.filter(in_box(area.south, area.north, area.west, area.east))
        .join(regions, "zipcode")
        .select(
            "zpid",
            DAY,
            "city",
            "zipcode",
            "region_id",
            "latitude",
            "longitude",
            "price",
        )
    )


def audit_searches(
    pages: DataFrame, search_areas: DataFrame, zip_areas: DataFrame
) -> DataFrame:
    """Count the records within each search's bounding box and regions, per capture day."""
    records = get_latest_valid_records(
        pages, record_fields("latitude", "longitude", "zipcode"), CAPTURE_KEYS
    )
    # A search has at most one row per region, which bounds the size of both collected sets.
    searches = search_areas.groupBy("search_id").agg(
        collect_set(struct(*_BOUNDING_BOX_FIELDS)).alias("boxes"),
        collect_set("region_id").alias("regions"),
    )
    in_any_box = exists(
        "boxes", lambda box: in_box(*(box[edge] for edge in _BOUNDING_BOX_FIELDS))
    )
    in_region = array_contains("regions", col("region_id"))
    return (
        null_safe_join(records, searches, ["search_id"], "left")
        .join(_zip_regions(zip_areas), "zipcode", "left")
        .groupBy(*CAPTURE_KEYS)
        .agg(
            count("*").alias("records"),
            count_if(isnull("latitude") | isnull("longitude")).alias("unplaced"),
            count_if(in_any_box).alias("in_box"),
            count_if(in_region).alias("in_region"),
            count_if(in_any_box & in_region).alias("in_both"),
        )
    )


def _zip_regions(zip_areas: DataFrame) -> DataFrame:
    return zip_areas.select(col("zip_code").alias("zipcode"), "region_id")
