"""Strict JSON parsing that accepts any valid document and preserves source value representations.

Fields are parsed as strings, so type conversion cannot fail. Unrequested fields are validated and
skipped. If a key is duplicated, the last value is used.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    when,
    xxhash64,
)

from tillwatch.functions.numbers import ColumnOrName, as_column, finite
from tillwatch.functions.times import parse_iso_time
from tillwatch.schemas import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

_STRING_END_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_PATTERN = f'"{_STRING_END_PATTERN}'

# Match numbers that would lose precision as doubles, and the text preceding each one.
_LONG_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
_BEFORE_LONG_NUMBER_PATTERN = (
    rf'(?:{_STRING_PATTERN}|[^"\d-]++|-?[\d.]{{1,15}}+(?![\d.eE]))*+'
)

# `parse_tagged_fields` prefixes every string with this marker to distinguish "1" from 1.
_STRING_MARKER = "'"

# Maximum object nesting depth supported by `extract_raw_objects`.
_MAX_PATTERN_DEPTH = 12


def members(text: ColumnOrName, field_names: Iterable[str]) -> Column:
    """Parse ``field_names`` into a struct of strings; null unless the text is one JSON object.

    Names are case-sensitive. Numbers keep full precision and are indistinguishable from numeric
    strings.
    """
    return _parse_object(_quote_long_numbers(as_column(text)), list(field_names))


def parse_tagged_fields(text: ColumnOrName, field_names: Iterable[str]) -> Column:
    """Parse fields like ``members``, tagging string values for ``cast_tagged_field``."""
    field_names = list(field_names)
    tagged_json = regexp_replace(
        text, rf'\G([^"]*+")({_STRING_END_PATTERN})', f"$1{_STRING_MARKER}$2"
    )
    return _parse_object(
        tagged_json, [_STRING_MARKER + name for name in field_names]
    ).cast(_string_struct_ddl(field_names))


def cast_tagged_field(field: Column, data_type: str) -> Column:
    """Cast a field if its JSON type matches: ``"1"`` is not a number, ``1.0`` is not an integer."""
    if data_type == "timestamp":
        return parse_iso_time(
            when(field.startswith(_STRING_MARKER), substr(field, lit(2)))
        )
    return (
        finite(field.try_cast(data_type))
        if data_type == "double"
        else field.try_cast(data_type)
    )


def objects(text: ColumnOrName, field_names: Iterable[str]) -> Column:
    """Parse an object or array of objects into an array of ``members`` structs; otherwise null."""
    field_names = list(field_names)
    quoted_json = _quote_long_numbers(as_column(text))
    elements = when(
        as_column(text).rlike(r"\A\s*+\["), _parse_array(quoted_json, field_names)
    ).otherwise(array(_parse_object(quoted_json, field_names)))
    return _null_unless(
        elements, lambda parsed: forall(parsed, lambda element: element.isNotNull())
    )


def extract_raw_objects(text: ColumnOrName) -> Column:
    """Extract the raw text of each JSON object, stopping at the first that is nested too deeply."""
    return regexp_extract_all(text, lit(rf"\G[\s,\[]*+({_object_pattern()})"))


def extract_leading_object(text: ColumnOrName) -> Column:
    """Extract the leading brace-balanced object if it ends a line; otherwise an empty string."""
    return regexp_extract(text, rf"\A{_object_pattern()}(?=[ \t\r]*+(?:\n|\z))", 0)


def _object_pattern(depth: int = _MAX_PATTERN_DEPTH) -> str:
    nested_pattern = f"|{_object_pattern(depth - 1)}" if depth > 1 else ""
    return rf'\{{(?:[^"{{}}]++|{_STRING_PATTERN}{nested_pattern})*+\}}'


def _quote_long_numbers(text: Column) -> Column:
    return regexp_replace(
        text, rf"\G({_BEFORE_LONG_NUMBER_PATTERN})({_LONG_NUMBER_PATTERN})", '$1"$2"'
    )


def _string_struct_ddl(field_names: Iterable[str]) -> str:
    return f"struct<{to_ddl(dict.fromkeys(field_names, 'string'))}>"


def _parse_object(text: Column, field_names: Sequence[str]) -> Column:
    return _parse_json_strict(
        text,
        _string_struct_ddl(field_names),
        f'{{"{field_names[0]}":"%s"}}',
        lambda sentinel: sentinel[field_names[0]],
    )


def _parse_array(text: Column, field_names: Sequence[str]) -> Column:
    schema = f"array<{_string_struct_ddl(field_names)}>"
    sentinel_template = f'[{{"{field_names[0]}":"%s"}}]'
    return _parse_json_strict(
        text,
        schema,
        sentinel_template,
        lambda sentinel: get(sentinel, 0)[field_names[0]],
    )


def _parse_json_strict(
    text: Column,
    schema: str,
    sentinel_template: str,
    extract_hash: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON value, returning null if it is malformed or has trailing content.

    Spark's parser stops after the first value and would accept ``{"a": 1} junk``. To detect this,
    the text is parsed in an array between two sentinels. Each holds the text's hash, wrapped by
    ``sentinel_template`` to match ``schema``. The sentinels are the first and third elements only
    if the text is exactly one value.
    """
    prefix, suffix = map(lit, sentinel_template.split("%s"))

    def parse(text: Column) -> Column:
        text_hash = xxhash64(text).cast("string")
        sentinel = concat(prefix, text_hash, suffix)
        comma = lit(",")
        wrapped_json = concat(
            lit('{"list":['), sentinel, comma, text, comma, sentinel, lit("]}")
        )

        def is_valid(parsed: Column) -> Column:
            leading_hash, trailing_hash = (
                extract_hash(get(parsed["list"], index)) for index in (0, 2)
            )
            return (
                parsed["damage"].isNull()
                & (leading_hash == trailing_hash)
                & (trailing_hash == text_hash)
            )

        parsed = from_json(
            wrapped_json, f"list array<{schema}>, damage string", _STRICT_JSON_OPTIONS
        )
        return get(_null_unless(parsed, is_valid)["list"], 1)

    return transform(array(text), parse)[0]


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the value if ``predicate`` holds, else null. Unlike ``when``, evaluates it once."""
    return get(F.filter(array(value), predicate), 0)
