"""Text normalization for matching, and quoting of SQL identifiers and literals."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
)


def sql_name(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, is empty or contains only spaces."""
    return isnull(text) | (trim(text) == "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_city(city: Column | str) -> Column:
    """Trim and lowercase a city name and collapse its spaces, keeping accents and punctuation."""
    return lower(regexp_replace(trim(city), " +", " "))


def normalize_address(address: Column | str) -> Column:
    """Normalize an address or unit to lowercase ASCII words separated by single spaces.

    Null becomes an empty string.
    """
    words = trim(regexp_replace(address, "[^A-Za-z0-9]+", " "))
    return coalesce(ascii_lower(words), lit(""))
