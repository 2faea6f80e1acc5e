"""JSON-to-VARIANT parsing, with a Python fallback for valid JSON that Spark's parser rejects."""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    pandas_udf,
    try_parse_json,
    when,
)
from pyspark.sql.types import VariantType, VariantVal
from pyspark.sql.variant_utils import VariantBuilder

# Maximum size of a VARIANT value in Spark.
MAX_VALUE_BYTES = 128 << 20


def with_parsed_json(df: DataFrame, name: str, json_col: Column) -> DataFrame:
    """Parse `json_col` into the VARIANT column `name`, with null for invalid JSON.

    Spark rejects strings over 20 million characters, keys over 50,000 characters, very long
    numbers and, by default, duplicate keys. Only rejected values fall back to the Python parser,
    which keeps the last value of a duplicate key. Valid JSON yields null only if it exceeds
    `MAX_VALUE_BYTES` or is nested roughly 1,000 levels deep.
    """

    @pandas_udf(VariantType())
    def parse_json_fallback(json_strings: pd.Series) -> pd.Series:
        class LargeVariantBuilder(VariantBuilder):
            def _get_integer_size(self, value: int) -> int:
                """Allow the format's 4-byte offsets; PySpark's builder is limited to 3 bytes."""
                return max((value.bit_length() + 7) // 8, 1)

        def reject_constant(constant: str) -> None:
            raise ValueError(f"{constant} is not JSON")

        def parse(json_str: str) -> VariantVal | None:
            try:
                json.loads(json_str, parse_constant=reject_constant)
                return VariantVal(*LargeVariantBuilder(MAX_VALUE_BYTES).build(json_str))
            except (ValueError, ArithmeticError, RecursionError):
                return None

        return json_strings.map(parse, na_action="ignore")

    native_result = col(name)
    value = coalesce(
        native_result, parse_json_fallback(when(native_result.isNull(), json_col))
    )
    # Wrap both parses in generators so the optimizer cannot inline them into downstream filters.
    parsed_df = df.withColumn(name, explode(array(try_parse_json(json_col))))
    return parsed_df.withColumn(name, explode(array(value)))
