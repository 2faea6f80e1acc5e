"""Raw load with schema evolution for source fields that are not in the declared schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, when
from pyspark.sql.types import StructType

from hearthlake.functions.dates import on_days
from hearthlake.functions.json_values import VARIANT
from hearthlake.functions.text import sql_name
from hearthlake.operators.days import distinct_days
from hearthlake.schemas import (
    BIGINT,
    DAY,
    DOUBLE,
    RAW_SCHEMA,
    RECORD_FIELDS,
    STRING,
    Field,
    check_name_collisions,
)
from hearthlake.session import intermediate
from hearthlake.sources import inference
from hearthlake.sources.day_table import DayTable, SchemaConflict
from hearthlake.sources.inference import NULL_TYPE, replace_scalar_types
from hearthlake.sources.pages import (
    get_latest_valid_fetches,
    extract_typed_records,
    explode_variant_records,
    extract_valid_props,
)


def load_with_new_fields(pages: DataFrame, target: DayTable) -> list[date]:
    """Append the capture days missing from the target in date order, with one write per day.

    An undeclared field becomes a column on the first day it is non-null. Older partitions are not
    rewritten and read it as null. Captures may be incomplete; only the latest valid fetches load.

    Each day is validated against the schema produced by the preceding days, so a batch load is
    equivalent to loading one day at a time. Raises `NameCollision` if two paths map to the same
    column name, and `SchemaConflict` if a value cannot be stored losslessly in its column's type.
    """
    with target.lock():
        latest_fetches = get_latest_valid_fetches(
            extract_valid_props(pages.filter(~on_days(target.days())))
        )
        with intermediate(latest_fetches.select(DAY, "props"), DAY) as props_df:
            written_days = []
            for day in distinct_days(props_df):
                day_df = props_df.filter(on_days([day]))
                undeclared_fields = _infer_undeclared_fields(
                    explode_variant_records(day_df), target.schema()
                )
                records = extract_typed_records(
                    day_df, [*RECORD_FIELDS, *undeclared_fields]
                )
                written_days += target.add_days(
                    inference.with_field_metadata(records, undeclared_fields), [day]
                )
            return written_days


def new_column_report(raw: DataFrame) -> DataFrame:
    """Report each undeclared column's first populated date and daily non-null count."""
    undeclared_columns = [name for name in raw.columns if name not in RAW_SCHEMA.names]
    populated_day = when(col("filled_rows") > 0, col(DAY))
    return (
        _count_non_null_values(raw, undeclared_columns)
        .select(
            DAY, "total_rows", explode("filled").alias("column_name", "filled_rows")
        )
        .withColumn(
            "added_on", F.min(populated_day).over(Window.partitionBy("column_name"))
        )
        .select(DAY, "column_name", "added_on", "total_rows", "filled_rows")
    )


def _infer_undeclared_fields(
    records: DataFrame, table_schema: StructType
) -> list[Field]:
    """Infer the undeclared fields with non-null values, reusing existing column types.

    New numeric fields default to double because the source sends both 1200 and 1200.5. If that
    would lose precision, integer fields stay bigint and the rest are stored as text.
    """
    declared_paths = [field.path for field in RECORD_FIELDS]
    leaf_fields = [
        leaf
        for leaf in inference.infer_leaf_types(records)
        if leaf.path not in declared_paths
    ]
    check_name_collisions([*declared_paths, *(leaf.path for leaf in leaf_fields)])
    leaf_fields = [leaf for leaf in leaf_fields if leaf.data_type != NULL_TYPE]

    def resolve_target_field(leaf: Field) -> Field:
        if column := inference.find_stored_column(table_schema, leaf):
            type_mapping = {STRING: VARIANT} if column.metadata.get("any_json") else {}
            return Field(leaf.path, replace_scalar_types(column.dataType, type_mapping))
        return Field(
            leaf.path,
            replace_scalar_types(leaf.data_type, {NULL_TYPE: VARIANT, BIGINT: DOUBLE}),
        )

    fields = list(map(resolve_target_field, leaf_fields))
    lossy_fields = (
        inference.find_precision_loss_fields(records, fields) if fields else []
    )
    for index, (leaf, field) in enumerate(zip(leaf_fields, fields)):
        if field in lossy_fields or not inference.is_readable_as(
            leaf.data_type, field.data_type
        ):
            if column := inference.find_stored_column(table_schema, leaf):
                stored_type = column.dataType.simpleString()
                incoming_type = leaf.data_type.simpleString()
                raise SchemaConflict(
                    f"{column.name} is {stored_type} and cannot hold these {incoming_type} values"
                )
            lossless_type = replace_scalar_types(
                leaf.data_type, {NULL_TYPE: VARIANT, DOUBLE: VARIANT}
            )
            fields[index] = Field(leaf.path, lossless_type)
    return fields


def _count_non_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each day's `total_rows` and a `filled` map from column name to non-null count."""
    entries = [expr for name in columns for expr in (lit(name), count(sql_name(name)))]
    non_null_counts = create_map(*entries).cast("map<string, bigint>")
    return df.groupBy(DAY).agg(
        count("*").alias("total_rows"), non_null_counts.alias("filled")
    )
