"""Strictly typed access to JSON stored in VARIANT values.

Spark's casts are lenient: they coerce 12 to "12", "12" to 12 and 1.9 to 1. Here a value of the
wrong JSON type becomes null instead, without affecting other fields or elements.

These functions take and return SQL expression strings. A record has dozens of fields, and parsing
one expression per field is much faster than building a tree of Column objects.
"""

from collections.abc import Sequence

from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from hearthlake.functions.text import sql_string
from hearthlake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING

# Marks a field with mixed JSON types. Its values are stored as strings.
VARIANT = VariantType()

# The VARIANT types accepted for each column type. Objects and arrays fail the cast anyway.
_TYPE_PREDICATES = {
    BIGINT: "= 'BIGINT'",
    DOUBLE: "NOT IN ('STRING', 'BOOLEAN')",
    STRING: "= 'STRING'",
    BOOLEAN: "= 'BOOLEAN'",
}


def object_to_map(value: str) -> str:
    """Cast a JSON object to a map, returning null for any other JSON type."""
    return f"try_cast({value} AS map<string, variant>)"


def get_path(value: str, path: Sequence[str]) -> str:
    """Extract the value at a case-sensitive key path, returning null if any key is missing."""
    for key in path:
        if key.isidentifier():
            value = f"try_variant_get({value}, '$.{key}')"
        else:
            value = f"try_element_at({object_to_map(value)}, {sql_string(key)})"
    return value


def is_object(value: str) -> str:
    """Check whether the value is a JSON object. The result is never null."""
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def json_kind(value: str) -> str:
    """Return the JSON type name: object, array, string, boolean, null or number."""
    return f"""CASE substring_index(schema_of_variant({value}), '<', 1)
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VOID' THEN 'null'
        ELSE 'number' END"""


def typed(value: str, data_type: DataType) -> str:
    """Cast the value to `data_type`, returning null on a JSON type mismatch.

    A double accepts any number, but a bigint accepts only integer literals.
    """
    if data_type == VARIANT:
        return f"try_cast({value} AS string)"
    if isinstance(data_type, ArrayType):
        element = typed("element", data_type.elementType)
        return f"transform(try_cast({value} AS array<variant>), element -> {element})"
    if isinstance(data_type, StructType):
        field_exprs = ", ".join(
            f"{sql_string(field.name)}, {typed(get_path(value, [field.name]), field.dataType)}"
            for field in data_type
        )
        return f"IF({is_object(value)}, named_struct({field_exprs}), NULL)"
    type_matches = f"schema_of_variant({value}) {_TYPE_PREDICATES[data_type]}"
    return f"IF({type_matches}, try_cast({value} AS {data_type.simpleString()}), NULL)"


def may_lose_precision(value: str, data_type: DataType) -> str:
    """Check whether `typed` could lose precision by casting a large integer to a double."""
    if isinstance(data_type, ArrayType):
        element = may_lose_precision("element", data_type.elementType)
        return f"(exists(try_cast({value} AS array<variant>), element -> {element}) <=> true)"
    if isinstance(data_type, StructType):
        checks = [
            may_lose_precision(get_path(value, [field.name]), field.dataType)
            for field in data_type
        ]
        return f"({' OR '.join(checks) or 'false'})"
    if data_type != DOUBLE:
        return "false"
    is_integer = f"schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL.[0-9]+,0.)$'"
    return f"(({is_integer} AND abs(try_cast({value} AS double)) >= {2**53}) <=> true)"


def overflow(value: str, data_type: DataType) -> str:
    """Return the value as a string, or null if it is a scalar that `typed` casts losslessly."""
    as_string = typed(value, VARIANT)
    if isinstance(data_type, ArrayType):
        return as_string
    return f"IF({typed(value, data_type)} IS NULL OR {may_lose_precision(value, data_type)}, {as_string}, NULL)"
