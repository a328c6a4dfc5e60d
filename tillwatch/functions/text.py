"""Parsers for numbers and CSV fields. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from tillwatch.functions.numbers import ColumnOrName, as_column, finite
from tillwatch.functions.times import parse_time

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'


def parse_number_lenient(text: Column, data_type: str) -> Column:
    """Parse a decimal number, allowing space padding. Integer types truncate toward zero."""
    is_number = text.rlike(rf"\A *+{_DECIMAL_PATTERN} *+\z")
    if data_type == "double":
        return when(is_number, finite(text.try_cast("double")))
    # Truncate the string directly: casting through a double would lose precision on 64-bit ids.
    truncated = (
        when(
            ~text.rlike(r"[eE]|(?<!\d)\."),
            substring_index(text, ".", 1).try_cast(data_type),
        )
        .when(F.abs(text.try_cast("double")) < 1, lit(0))
        .otherwise(text.try_cast("decimal(38,19)").try_cast(data_type))
    )
    return when(is_number, truncated)


def parse_value_strict(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``, rejecting padding and fractional parts in integers."""
    if data_type == "timestamp":
        return parse_time(text)
    if data_type == "double":
        return when(
            text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), finite(text.try_cast("double"))
        )
    return when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast(data_type))


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into a variable-length array of fields. Fields may be double-quoted."""
    line = as_column(line)
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )

    def unquote(field: Column) -> Column:
        return replace(
            regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}\z", "$1"),
            lit('""'),
            lit('"'),
        )

    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )
