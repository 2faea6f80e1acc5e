"""Column expressions shared by the operators that run entirely in the JVM."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    lit,
    sha2,
    split,
    substring,
    transform,
    unhex,
)

# Word delimiters (ASCII whitespace), for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` in `body` so that it is evaluated once, even inside higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum the integer results of `func` over an array, returning 0 for an empty array."""
    return aggregate(values, expr("0L"), lambda acc, x: acc + func(x))


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array from `values`, which must not be empty.

    The values are passed as one string literal to avoid a query plan node per element.
    """
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def short_digest(value: Column) -> Column:
    """Compute SHA-256 truncated to 128 bits. Collision risk is negligible for 10^12 values."""
    return unhex(substring(sha2(value, 256), 1, 32))
