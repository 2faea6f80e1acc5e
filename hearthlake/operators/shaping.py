"""Transformations that clean raw records and conform them to the staging schema."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.types import StructType

from hearthlake.functions.measures import (
    SQUARE_FEET_PER_ACRE,
    has_id,
    listing_date,
    lot_unit,
)
from hearthlake.functions.text import sql_name
from hearthlake.operators.ranking import top_n_per_group
from hearthlake.schemas import (
    DAY,
    RAW_SCHEMA,
    STAGED_NAMES,
    flat_name,
    check_name_collisions,
)

# Raw columns used by the market metrics, in order of precedence when deduplicating a listing.
_METRIC_INPUTS = (
    "price",
    "daysonzillow",
    "livingarea",
    "lotareavalue",
    "city",
    "zipcode",
)


def _leaf_paths(schema: StructType) -> list[tuple[str, ...]]:
    paths = []
    for field in schema:
        subpaths = (
            _leaf_paths(field.dataType)
            if isinstance(field.dataType, StructType)
            else [()]
        )
        paths += [(field.name, *subpath) for subpath in subpaths]
    return paths


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs into top-level columns with lowercase names. Arrays are left intact.

    Intended for records that Spark has already parsed, such as a JSON Lines export.
    """
    paths = _leaf_paths(df.schema)
    check_name_collisions(paths)
    return df.selectExpr(
        *(
            f"{'.'.join(map(sql_name, path))} AS {sql_name(flat_name(path))}"
            for path in paths
        )
    )


def with_capture_date(df: DataFrame, capture_date: date | None = None) -> DataFrame:
    """Add the capture date column, defaulting to today."""
    return df.withColumn(DAY, lit(capture_date or date.today()))


def with_declared_types(raw: DataFrame) -> DataFrame:
    """Cast flattened records to `RAW_SCHEMA`, appending any extra columns unchanged.

    Missing columns and values that fail to cast become null. Capture timestamps are truncated
    to dates.
    """
    cast_exprs = [
        f"try_cast({field.name if field.name in raw.columns else 'NULL'}"
        f" AS {field.dataType.simpleString()}) AS {field.name}"
        for field in RAW_SCHEMA
    ]
    extra_cols = [
        sql_name(name) for name in raw.columns if name not in RAW_SCHEMA.names
    ]
    return raw.selectExpr(*cast_exprs, *extra_cols)


def union_captures(*captures: DataFrame) -> DataFrame:
    """Union flattened captures by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(with_declared_types, captures),
    )


def lots_in_square_feet(raw: DataFrame) -> DataFrame:
    """Convert raw lot areas in acres to square feet. Callers should then deduplicate listings."""
    is_acres = lot_unit() == "acres"
    area = col("lotareavalue")
    unit = col("lotareaunit")
    return raw.withColumns(
        {
            "lotareavalue": when(is_acres, area * SQUARE_FEET_PER_ACRE).otherwise(area),
            "lotareaunit": when(is_acres, "sqft").otherwise(unit),
        }
    )


def one_version_each(raw: DataFrame) -> DataFrame:
    """Deduplicate to the highest-priced row per listing and capture. Rows with no ID are kept."""
    order_by = [desc(name) for name in _METRIC_INPUTS]
    deduped_df = top_n_per_group(
        raw.filter(has_id()), ["zpid", DAY], order_by, 1, "version"
    )
    return deduped_df.drop("version").unionByName(raw.filter(~has_id()))


def use_staged_names(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and rename the staging columns, retaining the capture date and the `keep` columns."""
    return raw.selectExpr(
        *(f"{old} AS {new}" for old, new in STAGED_NAMES.items()), DAY, *keep
    )


def deduplicate_rows(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop exact duplicate rows. A listing with two different prices keeps both rows.

    No shuffle is needed if the input is already partitioned by a subset of `within`.
    """
    # Grouping by one struct is twice as fast as grouping by dozens of separate columns.
    return rows.select(struct("*").alias("row"), *within).distinct().select("row.*")


def with_listing_date(rows: DataFrame) -> DataFrame:
    """Add `listing_date`: the row's date minus the listing's age, or null if the age is invalid."""
    return rows.withColumn("listing_date", listing_date(DAY, "days_on_zillow"))


def conform(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rename columns, deduplicate and add `listing_date`: all staging except the daily expansion.

    The extra columns in `within` are retained and included in the deduplication key.
    """
    return with_listing_date(deduplicate_rows(use_staged_names(raw, within), within))


def conform_with_lot_units(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the same rows as `conform`, with lot areas in square feet (null for unknown units).

    Rows that differ only in unit are merged and use their known unit, provided it is unambiguous.
    """
    sqft_per_unit = when(lot_unit() == "acres", SQUARE_FEET_PER_ACRE).when(
        lot_unit() == "sqft", 1
    )
    staged_row = struct(
        *(col(old).alias(new) for old, new in STAGED_NAMES.items()), DAY
    )
    resolved_unit_size = when(
        F.min("unit_size") == F.max("unit_size"), F.min("unit_size")
    )
    return (
        raw.select(staged_row.alias("row"), sqft_per_unit.alias("unit_size"), *within)
        .groupBy("row", *within)
        .agg(resolved_unit_size.alias("unit_size"))
        .select("row.*", "unit_size", *within)
        .withColumn("lot_area_value", col("lot_area_value") * col("unit_size"))
        .drop("unit_size")
        .transform(with_listing_date)
    )
