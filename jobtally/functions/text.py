"""Parse strings from downloaded files into typed values. Unparseable input becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    regexp_replace,
    replace,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

MISSING_MARKER = "NA"

# A plain cast would also accept "NaN", "Infinity", "1d" and "2024-9", so validate the format first.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_NUMBER_PATTERN = rf"\A\s*{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?\s*\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def nullify_missing_markers(
    text: Column, markers: tuple[str, ...] = ("", MISSING_MARKER)
) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*markers), text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as a fractional number, integer or ``yyyy-MM-dd`` date. Other types stay strings."""
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return text.try_cast(data_type)
    if isinstance(data_type, DateType):
        return when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
    return text


def parse_formatted_number(text: Column) -> Column:
    """Parse a formatted number such as ``" 1,234"``. Annotations such as ``(D)`` become null."""
    cleaned = trim(replace(text, lit(",")))
    return when(cleaned.rlike(rf"\A{_DECIMAL_PATTERN}\z"), cleaned.try_cast("double"))


def parse_json(content: Column, schema: str) -> Column:
    """Parse UTF-8 bytes as a single JSON value, returning a struct of ``value`` and ``complete``.

    Spark's parser returns partial results on error and ignores anything after the first value. To
    detect this, the text is wrapped in an object whose last field, ``complete``, is reached only if
    the whole file is well-formed; otherwise that field is null.
    """
    text = regexp_replace(try_validate_utf8(content.cast("string")), "\\A\ufeff", "")
    wrapped = concat(lit('{"value":'), text, lit(',"complete":true}'))
    return from_json(wrapped, f"value {schema}, complete boolean", _STRICT_JSON_OPTIONS)
