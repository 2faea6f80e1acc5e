"""Entity resolution: find listing ids that refer to the same physical property."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, substring_index

from hearthlake.functions.geo import is_not_null_island
from hearthlake.functions.measures import has_id
from hearthlake.functions.text import normalize_address
from hearthlake.operators.components import connected_components
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.spelling import find_similar_spellings
from hearthlake.session import materialize


def _normalize_addresses(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each listing id's locations, with `address` and `unit` normalized for matching."""
    return (
        raw.filter(has_id())
        .select("zpid", "zipcode", "streetaddress", "unit", *extra_cols)
        .distinct()
        .withColumns(
            {
                "address": normalize_address("streetaddress"),
                "unit": normalize_address("unit"),
            }
        )
        .drop("streetaddress")
    )


def near_duplicate_addresses(raw: DataFrame) -> DataFrame:
    """Return id pairs whose addresses fuzzy-match, with their minimum edit distance.

    ZIP code, house number and unit must match exactly. Spellings are compared once, regardless
    of how many ids and captures use them, and ids are joined back only to matching spellings.
    """
    blocking_keys = ["zipcode", "house_number", "unit"]
    addresses = (
        materialize(_normalize_addresses(raw.filter("zipcode IS NOT NULL")).distinct())
        .withColumn("house_number", substring_index("address", " ", 1))
        .filter(col("house_number").rlike("^[0-9]+$"))
        .withColumnRenamed("address", "text")
    )
    exact_matches = (
        addresses.groupBy(*blocking_keys, "text")
        .count()
        .filter("count > 1")
        .selectExpr(
            *blocking_keys, "text AS longer", "text AS shorter", "0L AS edit_distance"
        )
    )
    matches = find_similar_spellings(addresses, blocking_keys).unionByName(
        exact_matches
    )
    for side in ("longer", "shorter"):
        ids = addresses.withColumnsRenamed({"text": side, "zpid": f"{side}_id"})
        matches = null_safe_join(ids, matches, [*blocking_keys, side])
    return (
        matches.filter(
            "IF(edit_distance = 0, longer_id < shorter_id, longer_id <> shorter_id)"
        )
        .groupBy(
            least("longer_id", "shorter_id").alias("zpid_a"),
            greatest("longer_id", "shorter_id").alias("zpid_b"),
        )
        .agg(F.min("edit_distance").alias("edit_distance"))
    )


def property_clusters(raw: DataFrame) -> DataFrame:
    """Cluster ids linked by shared addresses or coordinates; the minimum id is `property_id`.

    The unit must also match, so flats in the same building are not merged. Each id is linked only
    to the minimum id at its location, which connects them without generating all pairs.
    """
    locations = materialize(_normalize_addresses(raw, "latitude", "longitude"))
    addresses = locations.filter("zipcode IS NOT NULL AND address RLIKE '^[0-9]'")
    coordinates = locations.dropna(subset=["latitude", "longitude"]).filter(
        is_not_null_island()
    )
    match_records = addresses.drop("latitude", "longitude").unionByName(
        coordinates.drop("zipcode", "address"), allowMissingColumns=True
    )
    join_keys = ["unit", "zipcode", "address", "latitude", "longitude"]
    shared_locations = (
        match_records.groupBy(*join_keys)
        .agg(F.min("zpid").alias("one"), F.max("zpid").alias("greatest"))
        .filter("one < greatest")
    )
    edges = null_safe_join(match_records, shared_locations, join_keys).select(
        "one", col("zpid").alias("other")
    )
    clusters = connected_components(locations.select("zpid").distinct(), "zpid", edges)
    return clusters.toDF("zpid", "property_id", "property_size")
