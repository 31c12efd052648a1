"""Split pipe-delimited lines and parse strings into typed values.

Unparseable values become null instead of raising, whether or not ANSI mode is enabled.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes or pipes.
# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^"|]*+)'
_LINE = rf"\A{_FIELD}(?:\|{_FIELD})*+\z"
_NEXT_FIELD = rf"\G({_FIELD})\|"

_INTEGER = r"\A[+-]?[0-9]++\z"
_KEY_NUMBER = r"\A[+-]?[0-9]++(?:\.[0-9]*+)?\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DASHED_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"\A(?!0000)[0-9]{8}\z"


def is_well_formed(line: Column) -> Column:
    """Return whether a line is non-empty and uses double quotes only to enclose whole fields."""
    return (line != "") & (~line.contains('"') | line.rlike(_LINE))


def split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted, untrimmed values; empty fields become null."""
    plain_values = F.transform(F.split(line, r"\|"), _null_if_empty)
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit("|")), F.lit(_NEXT_FIELD), 1)
    unquoted_values = F.transform(F.transform(raw_fields, _unquote), _null_if_empty)
    return F.when(line.contains('"'), unquoted_values).otherwise(plain_values)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression so downstream filters reuse its value instead of re-evaluating it.

    Predicate pushdown moves a filter below a projection by inlining the projected expressions,
    once per reference. Spark does not inline the output of a generator.
    """
    return F.explode_outer(F.array(expr))


def key_number(text: Column) -> Column:
    """Normalize a key to a 32-bit integer, so ``'9'``, ``' 009'`` and ``'9.7'`` all become 9."""
    text = F.trim(text)
    return F.when(
        text.rlike(_KEY_NUMBER), F.substring_index(text, ".", 1).try_cast("int")
    )


def parse_unbounded_double(text: Column) -> Column:
    """Parse a decimal number of any magnitude as a double, overflowing to infinity."""
    text = F.trim(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text strictly, trimming surrounding spaces unless the target type is a string.

    Unlike a cast, this rejects ``'NaN'`` and ``'1d'`` as numbers, ``'yes'`` as a boolean and
    ``'2024'`` as a date. Dates must be formatted as ``yyyy-MM-dd`` or ``yyyyMMdd``.
    """
    if isinstance(data_type, StringType):
        return text
    parser = _PARSERS.get(type(data_type))
    if parser is None:
        raise ValueError(f"cannot read {data_type.simpleString()} values from text")
    return parser(F.trim(text), data_type)


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _unquote(field: Column) -> Column:
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def _parse_integer(text: Column, data_type: DataType) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def _parse_double(text: Column, data_type: DataType) -> Column:
    value = text.try_cast(data_type)
    return F.when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def _parse_decimal(text: Column, data_type: DecimalType) -> Column:
    # Check the magnitude first, because rescaling a number such as 1e-99999999 takes minutes.
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(~text.rlike(_NUMBER), None)
        .when(magnitude < 10.0 ** -(data_type.scale + 1), F.lit(0).cast(data_type))
        .when(magnitude < 10.0 ** (data_type.precision + 1), text.try_cast(data_type))
    )


def _parse_date(text: Column, data_type: DataType) -> Column:
    dashed = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    iso_date = F.when(text.rlike(_DASHED_DATE), text).when(
        text.rlike(_COMPACT_DATE), dashed
    )
    return iso_date.try_cast(data_type)


def _parse_boolean(text: Column, data_type: DataType) -> Column:
    return F.when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast(data_type))


_PARSERS: dict[type, Callable[..., Column]] = {
    IntegerType: _parse_integer,
    LongType: _parse_integer,
    DoubleType: _parse_double,
    DecimalType: _parse_decimal,
    DateType: _parse_date,
    BooleanType: _parse_boolean,
}
