"""Data quality checks for raw captures: invalid values, anomalies and conflicting duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    lag,
    struct,
    when,
)

from hearthlake.functions.geo import has_position
from hearthlake.functions.measures import has_id, has_usable_age
from hearthlake.functions.text import is_blank
from hearthlake.operators.days import distinct_days, fill_missing_days
from hearthlake.operators.joins import null_safe_join
from hearthlake.schemas import (
    BIGINT,
    BOOLEAN,
    DAY,
    DOUBLE,
    RAW_SCHEMA,
    SHOWINGS,
    STAGED_NAMES,
    STRING,
)
from hearthlake.session import materialize
from hearthlake.sources.lake import Lake


def _validation_rules() -> dict[str, Column]:
    """Return the predicates a valid row must satisfy. A null result counts as a failure."""
    return {
        "zpid": has_id(),
        "age": has_usable_age(),
        "price": col("price") > 0,
        "area": isnull("livingarea") | (col("livingarea") > 0),
        "city": ~is_blank("city"),
        "zip": col("zipcode").rlike(r"\A[0-9]{5}\z"),
        "position": has_position(),
    }


def with_failed_rules(raw: DataFrame) -> DataFrame:
    """Add `failed_rules`, an array of the rule names each row fails (empty for valid rows)."""
    failures = [
        when(predicate, None).otherwise(name)
        for name, predicate in _validation_rules().items()
    ]
    return raw.withColumn("failed_rules", array_compact(array(*failures)))


def validate_captures(lake: Lake, raw: DataFrame) -> DataFrame:
    """Write valid rows to `raw.clean_listings` and the rest to `quarantine.invalid_listings`.

    Returns failure counts per capture and rule, computed from the written tables. The `any` rule
    counts rows with at least one failure.
    """
    days = distinct_days(raw)
    validated_df = with_failed_rules(raw)
    clean_table = lake.table("raw", "clean_listings", raw.schema)
    invalid_table = lake.table("quarantine", "invalid_listings", validated_df.schema)
    clean_table.replace_days(
        validated_df.filter("size(failed_rules) = 0").drop("failed_rules"), days
    )
    invalid_table.replace_days(validated_df.filter("size(failed_rules) > 0"), days)

    failure_counts = {
        name: count_if(array_contains("failed_rules", name))
        for name in _validation_rules()
    }
    failure_counts["any"] = F.count("failed_rules")
    return (
        invalid_table.read(days)
        .select(DAY, "failed_rules")
        .unionByName(clean_table.read(days).select(DAY), allowMissingColumns=True)
        .groupBy(DAY)
        .agg(
            F.count("*").alias("total_rows"),
            *(count.alias(name) for name, count in failure_counts.items()),
        )
        .unpivot([DAY, "total_rows"], list(failure_counts), "rule_name", "failed_rows")
        .select(DAY, "rule_name", "failed_rows", "total_rows")
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts and current and prior null rates by capture and column.

    Helps detect source fields that stop being populated or become constant.
    """
    columns = [name for name in RAW_SCHEMA.names if name not in (DAY, SHOWINGS)]
    is_null = isnull("whole") & isnull("fraction") & isnull("text")
    previous_null_share = lag("null_share").over(
        Window.partitionBy("column_name").orderBy(DAY)
    )
    return (
        _value_counts(raw, columns)
        .groupBy(DAY, "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_rows"),
            count_if(~is_null).alias("distinct_values"),
        )
        .withColumn("null_share", col("null_rows") / col("total_rows"))
        .withColumn("previous_null_share", previous_null_share)
    )


def volume_alerts(
    raw: DataFrame, lookback_captures: int = 4, tolerance: float = 0.25
) -> DataFrame:
    """Flag listing volume anomalies per capture and state against a trailing average.

    This catches searches that silently return fewer results. `alert` is `drop` or `surge` when the
    relative deviation from the baseline exceeds `tolerance`, and null otherwise.
    """
    counts = raw.groupBy("state", DAY).agg(count_distinct("zpid").alias("listings"))
    lookback_window = (
        Window.partitionBy("state").orderBy(DAY).rowsBetween(-lookback_captures, -1)
    )
    listings = col("listings")
    baseline = col("usual_listings")
    is_drop = listings < (1 - tolerance) * baseline
    is_surge = listings > (1 + tolerance) * baseline
    return (
        fill_missing_days(counts, ["state"], distinct_days(raw))
        .fillna(0)
        .withColumn("usual_listings", avg(listings).over(lookback_window))
        .withColumn("alert", when(is_drop, "drop").when(is_surge, "surge"))
    )


def find_conflicting_rows(raw: DataFrame) -> DataFrame:
    """Find listings with conflicting versions within a capture and report the differing columns.

    Deduplication keeps every distinct version, so the metrics overcount these listings. Only the
    few listings with duplicate keys are compared column by column.
    """
    listing_keys = [DAY, "zpid"]
    compare_columns = sorted(STAGED_NAMES.keys() - {"zpid"})
    duplicate_keys = materialize(
        raw.filter(has_id())
        .groupBy(*listing_keys)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    records = raw.select(*listing_keys, struct(*compare_columns).alias("version"))
    versions = null_safe_join(records, duplicate_keys, listing_keys).distinct()
    conflicts = (
        versions.groupBy(*listing_keys)
        .agg(F.count("*").alias("versions"), F.min("version").alias("least"))
        .filter("versions > 1")
    )
    # Build a bitmask with one bit per column, set if any version differs from the minimum version.
    bit_positions = list(enumerate(compare_columns))
    diff_mask = " | ".join(
        f"IF(version.{name} <=> least.{name}, 0, {2**bit})"
        for bit, name in bit_positions
    )
    diff_names = ", ".join(
        f"IF(bit_get(varying, {bit}) = 1, '{name}', NULL)"
        for bit, name in bit_positions
    )
    return (
        null_safe_join(versions, conflicts, listing_keys)
        .groupBy(*listing_keys, "row_count", "versions")
        .agg(
            expr(f"bit_or({diff_mask})").alias("varying"),
            F.min("version.price").alias("lowest_price"),
            F.max("version.price").alias("highest_price"),
        )
        .withColumn("varying", expr(f"concat_ws(',', {diff_names})"))
        .withColumnRenamed("varying", "differing_columns")
    )


def _value_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count value frequencies per day and `column_name` for multiple columns in a single scan.

    Values are unpivoted into `whole`, `fraction` or `text` by type to preserve numeric comparison.
    """
    sql_types = {
        BIGINT: "bigint",
        BOOLEAN: "bigint",
        DOUBLE: "double",
        STRING: "string",
    }
    stack_args = []
    for name in columns:
        target_type = sql_types[RAW_SCHEMA[name].dataType]
        stack_args.append(f"'{name}'")
        for sql_type in ("bigint", "double", "string"):
            stack_args.append(
                f"CAST({name if sql_type == target_type else 'NULL'} AS {sql_type})"
            )
    stacked = raw.selectExpr(
        DAY,
        f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, whole, fraction, text)",
    )
    return stacked.groupBy(*stacked.columns).count()
