"""Dashboard filters, each with an optional day, city and ZIP code.

A blank field is a wildcard. Any other value must match exactly, without normalization.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from hearthlake.functions.dates import on_days, parse_day, partition_key
from hearthlake.functions.measures import days_on_market
from hearthlake.functions.text import is_blank
from hearthlake.operators.days import distinct_days, latest_day
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.metrics import MARKET_KEYS, market_metrics
from hearthlake.schemas import DAY

ANY = ""
_FILTER_COLUMNS = {field: f"wanted_{field}" for field in MARKET_KEYS}


def apply_filter(
    df: DataFrame,
    day: date | None = None,
    city: str | None = None,
    zip_code: str | None = None,
) -> DataFrame:
    """Apply an ad hoc filter to staged or curated rows. Predicates are pushed down to the scan."""
    for field, value in zip(MARKET_KEYS, (day, city, zip_code)):
        if value and str(value).strip(" "):
            df = df.filter(col(field) == value)
    return df


def normalize_filters(filters: DataFrame) -> DataFrame:
    """Return saved filters as `filter_id` and `wanted_<field>` columns, with blanks as `ANY`."""
    return filters.select(
        "filter_id",
        *(
            when(is_blank(field), ANY).otherwise(col(field)).alias(filter_col)
            for field, filter_col in _FILTER_COLUMNS.items()
        ),
    )


def join_filters(
    df: DataFrame, filters: DataFrame, field_exprs: Mapping[str, Column]
) -> DataFrame:
    """Join rows to the normalized filters they match.

    `field_exprs` maps each field to an expression for the row's string value. Each row is exploded
    into its own value and the `ANY` wildcard for every field. Matching is then an equi-join,
    whose cost per row does not grow with the number of filters.
    """
    for field, expr in field_exprs.items():
        join_values = array_distinct(array(lit(ANY), coalesce(expr, lit(ANY))))
        df = df.withColumn(_FILTER_COLUMNS[field], explode(join_values))
    return null_safe_join(
        df, filters, [_FILTER_COLUMNS[field] for field in field_exprs]
    )


def metrics_slice(curated: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the curated rows that match each filter."""
    field_exprs = {
        DAY: partition_key(DAY),
        "city": col("city"),
        "zip_code": col("zip_code"),
    }
    matched = join_filters(curated, normalize_filters(filters), field_exprs)
    return matched.select("filter_id", *curated.columns)


def overview(panel: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute each filter's five overview metrics for one day (default: latest).

    Metrics are computed from the panel because the curated medians cannot be re-aggregated.
    Filters with identical values are computed only once.
    """
    resolved_filters = _resolve_filter_days(panel, filters)
    filter_cols = list(_FILTER_COLUMNS.values())
    metrics = market_metrics(
        _join_single_day_filters(
            panel, resolved_filters.select(*filter_cols).distinct()
        ),
        filter_cols,
    )
    filter_metrics = null_safe_join(resolved_filters, metrics, filter_cols, "left")
    return filter_metrics.drop(*filter_cols).fillna({"total_listings": 0})


def available_listings(panel: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the listings on the market that match each filter for one day (default: latest)."""
    return (
        _join_single_day_filters(panel, _resolve_filter_days(panel, filters))
        .select(
            "filter_id",
            DAY,
            "zpid",
            "street_address",
            "unit",
            "city",
            "zip_code",
            "home_type",
            "home_status",
            "bedrooms",
            "bathrooms",
            "living_area",
            "price",
            days_on_market().alias("days_on_market"),
        )
        .distinct()
    )


def _resolve_filter_days(panel: DataFrame, filters: DataFrame) -> DataFrame:
    """Normalize filters and resolve each day: the panel's latest if blank, null if unparseable."""
    filter_day = col(_FILTER_COLUMNS[DAY])
    resolved_day = when(filter_day == ANY, latest_day(panel)).otherwise(
        parse_day(filter_day)
    )
    return normalize_filters(filters).withColumn(_FILTER_COLUMNS[DAY], resolved_day)


def _join_single_day_filters(panel: DataFrame, filters: DataFrame) -> DataFrame:
    """Join panel rows to single-day filters, pruning partitions that no filter references."""
    days = distinct_days(
        filters.dropna(subset=_FILTER_COLUMNS[DAY]), _FILTER_COLUMNS[DAY]
    )
    field_exprs = {"city": col("city"), "zip_code": col("zip_code")}
    matched = join_filters(panel.filter(on_days(days)), filters, field_exprs)
    return matched.filter(col(DAY) == col(_FILTER_COLUMNS[DAY]))
