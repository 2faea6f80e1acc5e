"""Overview metrics, precomputed for every filter combination so each request is a lookup."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthlake.dashboard.filters import apply_filter
from hearthlake.operators.days import distinct_days
from hearthlake.operators.metrics import (
    MARKET_KEYS,
    expand_grouping_sets,
    market_metrics,
)
from hearthlake.schemas import CURATED_SCHEMA, STRING, build_schema
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.lake import Lake

_GRAINS = {
    "city_zip": ["city", "zip_code"],
    "city": ["city"],
    "zip": ["zip_code"],
    "all": [],
}
_SCHEMA = build_schema(
    grain=STRING, **{column.name: column.dataType for column in CURATED_SCHEMA}
)


def overview_table(lake: Lake) -> DayTable:
    """Return the `curated.overviews` table.

    Only the `grain` column distinguishes a null city or ZIP code from a blank (wildcard) filter.
    """
    return lake.table("curated", "overviews", _SCHEMA)


def store_overviews(lake: Lake, panel: DataFrame) -> DayTable:
    """Write the five overview metrics for each panel day at every grain in `_GRAINS`.

    Medians at every grain are computed from listing rows, in a single pass with one shuffle.
    """
    table = overview_table(lake)
    metrics = market_metrics(
        expand_grouping_sets(panel, _GRAINS), ["grain", *MARKET_KEYS]
    )
    table.replace_days(metrics, distinct_days(panel))
    return table


def look_up_overview(
    lake: Lake,
    day: date | str | None = None,
    city: str | None = None,
    zip_code: str | None = None,
) -> DataFrame:
    """Return a filter's five overview metrics as one row, reading only that day's partition.

    A blank day defaults to the latest stored day, and a blank city or ZIP code is a wildcard. Other
    values must match exactly, with the day as YYYY-MM-DD. With no match, `total_listings` is 0.
    """

    def is_set(value: date | str | None) -> bool:
        return bool(str(value or "").strip(" "))

    table = overview_table(lake)
    stored_days = table.days()
    days = (
        [d for d in stored_days if str(d) == str(day)]
        if is_set(day)
        else stored_days[-1:]
    )
    filter_keys = [
        key
        for key, value in {"city": city, "zip_code": zip_code}.items()
        if is_set(value)
    ]
    grain = next(
        name for name, grain_keys in _GRAINS.items() if grain_keys == filter_keys
    )
    matched = apply_filter(table.read(days), city=city, zip_code=zip_code).filter(
        col("grain") == grain
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in CURATED_SCHEMA.names
        if name not in MARKET_KEYS
    ]
    return matched.agg(*agg_exprs).fillna({"total_listings": 0})
