"""Expressions for parsing log text and formatting values as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

# Matches a comma and the following field, captured in group 1 if quoted, otherwise in group 2.
_CSV_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*+))'


def null_as_empty(column: str | Column) -> Column:
    return coalesce(column, lit(""))


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def is_not_blank(text: Column) -> Column:
    """Check for any non-whitespace character. ``trim`` would only handle plain spaces."""
    return text.rlike(r"(?U)[^\s\x1c-\x1f]")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values.

    ``from_csv`` needs a fixed schema, but the field count varies by log. Most lines have no quotes
    and are split on commas. The rest are first rewritten with newlines as field delimiters.
    """
    newline_delimited = regexp_replace(
        concat(lit(","), line), _CSV_FIELD_PATTERN, "\n$1$2"
    )
    unquoted = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def parse_double(text: Column) -> Column:
    """Parse a decimal as a double; null if invalid. A plain cast would accept 'NaN' and '98.6F'."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_bigint(text: Column) -> Column:
    """Parse a decimal as a bigint, truncating toward zero; null if invalid or out of range.

    The digits are never converted through a double, which would lose precision above 2**53.
    """
    truncated = coalesce(
        text.try_cast("bigint"),
        regexp_replace(text, r"\.\d* *\z", "").try_cast("bigint"),
        when(F.abs(text.try_cast("double")) < 1, lit(0).cast("bigint")),
        text.try_cast("decimal(38,19)").try_cast("bigint"),
    )
    return when(text.rlike(_DECIMAL_PATTERN), truncated)


def format_decimal(value: Column, decimals: int, suffix: str = "") -> Column:
    """Format ``value`` with a fixed number of decimal places, or as 'N/A' if it is null.

    The double's exact value is rounded half to even: 274.25 becomes 274.2, and 0.15 becomes 0.1.
    """
    formatted = call_function(
        "format_number", value.cast("double"), lit(f"{0:.{decimals}f}")
    )
    return when(value.isNull(), "N/A").otherwise(concat(formatted, lit(suffix)))
