"""Schema inference for listing records."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, struct
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    NullType,
    StructField,
    StructType,
)

from hearthlake.functions.json_values import (
    VARIANT,
    is_object,
    get_path,
    may_lose_precision,
)
from hearthlake.functions.text import sql_name
from hearthlake.schemas import (
    BIGINT,
    DAY,
    DOUBLE,
    STRING,
    Field,
    NameCollision,
    OverflowField,
    check_name_collisions,
)
from hearthlake.session import setting

# Inferred type of a field whose values are all null.
NULL_TYPE = NullType()


def infer_fields(
    records: DataFrame, stored_schema: StructType = StructType()
) -> list[Field]:
    """Infer the fields of the `record` column and reconcile them with `stored_schema`.

    A new field uses its inferred type, or loads as a string if its values have mixed JSON types,
    are all null, or are numbers that no single type represents exactly. An existing column keeps
    its type; incompatible values go to an accompanying `OverflowField` column, so the load
    neither fails nor loses data.
    """
    leaves = infer_leaf_types(records)
    fields = []
    for leaf in leaves:
        column = find_stored_column(stored_schema, leaf)
        dtype = column.dataType if column else leaf.data_type
        fields.append(
            Field(
                leaf.path,
                replace_scalar_types(dtype, {NULL_TYPE: VARIANT, STRING: VARIANT}),
            )
        )
    lossy_fields = find_precision_loss_fields(records, fields)

    resolved = []
    for leaf, field in zip(leaves, fields):
        if (
            is_readable_as(leaf.data_type, field.data_type)
            and field not in lossy_fields
        ):
            resolved.append(field)
        elif find_stored_column(stored_schema, leaf):
            resolved += [field, OverflowField(*field)]
        else:
            resolved.append(
                Field(
                    field.path, replace_scalar_types(field.data_type, {DOUBLE: VARIANT})
                )
            )
    if len({field.name for field in resolved}) < len(resolved):
        raise NameCollision(
            "a field of the records has the name of another's overflow column"
        )
    return resolved


def find_stored_column(stored_schema: StructType, field: Field) -> StructField | None:
    """Return the field's stored column, if any. Raises `NameCollision` if the JSON paths differ."""
    for column in stored_schema:
        if column.name.lower() == field.name:
            check_name_collisions(
                [tuple(column.metadata.get("json_path", field.path)), field.path]
            )
            return column
    return None


def with_field_metadata(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Attach column metadata for later loads: the JSON path and whether any JSON is accepted."""
    metadata = {
        field.name: {
            "json_path": list(field.path),
            "any_json": field.data_type
            != replace_scalar_types(field.data_type, {VARIANT: STRING}),
        }
        for field in fields
    }
    columns = records.columns
    return records.select(
        [col(sql_name(c)).alias(c, metadata=metadata.get(c)) for c in columns]
    )


def is_readable_as(source: DataType, target: DataType) -> bool:
    """Return whether all `source` values can be read as `target`. Struct fields match by name."""
    if (
        target == VARIANT
        or source in (target, NULL_TYPE)
        or (source, target) == (BIGINT, DOUBLE)
    ):
        return True
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return is_readable_as(source.elementType, target.elementType)
    if isinstance(source, StructType) and isinstance(target, StructType):
        target_types = {f.name: f.dataType for f in target}
        return all(
            is_readable_as(f.dataType, target_types.get(f.name, NULL_TYPE))
            for f in source
        )
    return False


def find_precision_loss_fields(
    records: DataFrame, fields: Sequence[Field]
) -> list[Field]:
    """Return the fields containing integers that may lose precision when read as doubles."""
    checks = [
        may_lose_precision(get_path("record", path), dtype) for path, dtype in fields
    ]
    results = records.agg(
        array(*(expr(f"bool_or({check})") for check in checks))
    ).first()[0]
    return [field for field, is_lossy in zip(fields, results) if is_lossy]


def replace_scalar_types(
    dtype: DataType, mapping: Mapping[DataType, DataType]
) -> DataType:
    """Recursively replace scalar types. An empty struct is treated as `NULL_TYPE`."""
    if isinstance(dtype, ArrayType):
        return ArrayType(replace_scalar_types(dtype.elementType, mapping))
    if not isinstance(dtype, StructType):
        return DOUBLE if isinstance(dtype, DecimalType) else mapping.get(dtype, dtype)
    fields = [
        StructField(f.name, replace_scalar_types(f.dataType, mapping)) for f in dtype
    ]
    return StructType(fields) if fields else mapping.get(NULL_TYPE, dtype)


def infer_leaf_types(records: DataFrame) -> list[Field]:
    """Infer the leaf fields of the `record` column, sorted by name. Scans all rows, not a sample.

    Fields with mixed JSON types are inferred as `VARIANT`. Raises `NameCollision` if two paths
    flatten to the same name.

    Spark merges the record schemas in one aggregation, but falls back to VARIANT at paths with
    mixed types. Those paths get another pass that infers object and non-object values separately.
    """
    fields = []
    pending_paths = [()]
    while pending_paths:
        paths, pending_paths = pending_paths, []
        # Without case sensitivity, Spark merges keys that differ only in case, hiding collisions.
        with setting(records.sparkSession, "spark.sql.caseSensitive", "true"):
            variant_schemas = records.agg(*map(_variant_schemas_at, paths)).first()
        for path, (object_schema, leaf_schema) in zip(paths, variant_schemas):
            if leaf_schema != "VOID":
                fields.append(Field(path, _parse_variant_schema(leaf_schema)))
            for leaf_path, dtype in _iter_leaf_types(
                path, _parse_variant_schema(object_schema)
            ):
                if dtype == VARIANT:
                    pending_paths.append(leaf_path)
                else:
                    fields.append(Field(leaf_path, dtype))

    check_name_collisions(field.path for field in fields)
    if any(field.name == DAY for field in fields):
        raise NameCollision(
            f"a field of the records flattens to {DAY!r}, the capture day's name"
        )
    return sorted(fields, key=lambda field: field.name)


def _variant_schemas_at(path: tuple[str, ...]) -> Column:
    value = get_path("record", path)
    return struct(
        expr(f"schema_of_variant_agg(IF({is_object(value)}, {value}, NULL))"),
        expr(f"schema_of_variant_agg(IF({is_object(value)}, NULL, {value}))"),
    )


def _parse_variant_schema(ddl: str) -> DataType:
    """Parse a VARIANT schema string into a data type, converting decimals to doubles."""
    return replace_scalar_types(
        DataType.fromDDL(ddl.replace("OBJECT<", "STRUCT< ")), {}
    )


def _iter_leaf_types(
    path: tuple[str, ...], dtype: DataType
) -> Iterator[tuple[tuple, DataType]]:
    """Recursively yield the path and data type of each leaf field in a struct."""
    for field in dtype.fields if isinstance(dtype, StructType) else []:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_types((*path, field.name), field.dataType)
        else:
            yield (*path, field.name), field.dataType
