"""Length checks, message formatting and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    length,
    lit,
    pandas_udf,
    regexp_replace,
    rtrim,
    trim,
)

# Placeholder for null values in formatted messages.
NULL_TEXT = "<NULL>"

# Space, tab, line feed, carriage return and no-break space.
WHITESPACE_PATTERN = "[ \t\n\r\N{NO-BREAK SPACE}]+"


def exceeds_varchar_limit(text: Column | str, limit: int) -> Column:
    """Check whether text overflows ``VARCHAR(limit)``, ignoring trailing spaces. False for null."""
    return coalesce(length(rtrim(text)) > limit, lit(False))


def message(template: str, *values: Column) -> Column:
    """Format a ``%s`` template with the given values, rendering nulls as ``NULL_TEXT``."""
    string_values = [coalesce(value.cast("string"), lit(NULL_TEXT)) for value in values]
    return format_string(template, *string_values)


def normalize_name(name: Column | str) -> Column:
    """Normalise a name's Unicode form, case and whitespace, preserving accents.

    Spark has no built-in Unicode normalisation, so NFC composition runs in a pandas UDF.
    """
    normalize_udf = pandas_udf(
        lambda names: names.str.normalize("NFC").str.lower(), "string"
    )
    return trim(regexp_replace(normalize_udf(name), WHITESPACE_PATTERN, " "))
