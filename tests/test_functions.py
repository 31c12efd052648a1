"""Tests for column expressions: dates, exact arithmetic and text parsing."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfwise.functions import days, numbers, text
from shelfwise.session import temporary_settings
from shelfwise.sources.literals import literal_table


def evaluate(spark, expression, values, data_type="string"):
    df = literal_table(
        spark, enumerate(values), f"n int, value {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(df.select("n", expression(F.col("value"))).collect())
    ]


def split_line(line):
    return F.when(text.is_well_formed(line), text.split_fields(line))


def test_day_key_epoch_is_saturday():
    assert days.day_key(date(2024, 3, 12)) == 45363
    assert days.day_key(date(2024, 3, 9)) % 7 == 0


def test_weeks_end_on_saturday(spark):
    week = [date(2024, 3, 2) + timedelta(n) for n in range(8)]
    assert evaluate(spark, days.last_saturday, week, "date") == [week[0]] * 7 + [
        week[7]
    ]
    assert evaluate(spark, days.week_end, week, "date") == [week[0]] + [week[7]] * 7
    assert evaluate(spark, days.last_saturday_key, [-1, 0, 6, 7], "int") == [
        -7,
        0,
        0,
        7,
    ]
    assert evaluate(spark, days.week_end_key, [-1, 0, 1, 7], "int") == [0, 0, 7, 7]


def test_safe_ratio_is_zero_unless_both_operands_are_positive(spark):
    pairs = [[1, 4], [0, 4], [1, 0], [-1, 4], [None, 4]]
    ratios = evaluate(
        spark, lambda v: numbers.safe_ratio(v[0], v[1]), pairs, "array<int>"
    )
    assert ratios == [0.25, 0, 0, 0, 0]


def test_ceil_div_is_exact_beyond_double_precision(spark):
    pairs = [[20, 20], [21, 20], [2**60 + 1, 2**60]]
    assert evaluate(
        spark, lambda v: numbers.ceil_div(v[0], v[1]), pairs, "array<long>"
    ) == [1, 2, 2]


def test_seeded_hash_is_md5_of_seed_and_keys(spark):
    hashes = evaluate(
        spark, lambda _: numbers.seeded_hash(7, "n", "value"), [42], "long"
    )
    assert hashes == [hashlib.md5(b"7|0|42").hexdigest()]


def test_splits_valid_lines_and_rejects_malformed_lines(spark):
    # The malformed lines are synthetic test data.
    cases = {
        "a|b": ["a", "b"],
        "|": [None, None],
        ' a |""|NA|c\\': [" a ", None, "NA", "c\\"],
        '"a|b"|"say ""hi"""|': ["a|b", 'say "hi"', None],
        '""""': ['"'],
        '"棚📦"| ': ["棚📦", " "],
        "": None,
        'a"b': None,
        '"cut off': None,
        '"a" |b': None,
        '"a" ': None,
        '"a"b"': None,
    }
    assert evaluate(spark, split_line, cases) == list(cases.values())


def test_long_quoted_fields_are_not_truncated(spark):
    long_field = 'x"|' * 200_000
    line = '1|"' + long_field.replace('"', '""') + '"'
    assert evaluate(spark, split_line, [line, line[:-1]]) == [["1", long_field], None]


def test_split_fields_stops_at_malformed_field_in_long_line(spark):
    assert evaluate(spark, text.split_fields, ["1|" + "x" * 1_000_000 + '"|2']) == [
        ["1"]
    ]


@given(
    st.lists(
        st.lists(st.text('a |"\\é', max_size=5), min_size=2, max_size=5), min_size=40
    )
)
def test_quoted_fields_round_trip(spark, records):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if '"' in field or "|" in field
            else field
        )

    lines = ["|".join(map(quote_field, record)) for record in records]
    assert evaluate(spark, split_line, lines) == [
        [f or None for f in record] for record in records
    ]


def test_key_number_parsing(spark):
    cases = {
        "9": 9,
        " 009 ": 9,
        "+9.": 9,
        "-9.99": -9,
        "-0.5": 0,
        "0" * 40 + "7": 7,
        "2147483647": 2147483647,
        "-2147483648": -2147483648,
        "2147483648": None,
        ".5": None,
        "9e1": None,
        "\t9": None,
        "９": None,
        "x9": None,
        None: None,
    }
    assert evaluate(spark, text.key_number, cases) == list(cases.values())


CONVERSION_CASES = {
    "string": {" a ": " a "},
    "int": {" +07 ": 7, "7.0": None, "2147483648": None, " ": None, "7\t": None},
    "bigint": {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    "double": {
        ".5": 0.5,
        "5.": 5.0,
        "-1E2": -100.0,
        "1e999": None,
        "NaN": None,
        "1d": None,
    },
    "decimal(18,2)": {
        "1.005": Decimal("1.01"),
        "-0.005": Decimal("-0.01"),
        "1e2": Decimal(100),
        "0e99": Decimal(0),
        "1e-99999999": Decimal(0),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "1e99999999": None,
        "1,5": None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        " 20240229": date(2024, 2, 29),
        "2023-02-29": None,
        "20241301": None,
        "2024-2-9": None,
        "2024": None,
        "00000101": None,
    },
    "boolean": {"TRUE": True, " false ": False, "t": None, "1": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_name", CONVERSION_CASES)
def test_strict_conversion(spark, type_name, ansi):
    cases = CONVERSION_CASES[type_name]
    data_type = DataType.fromDDL(type_name)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        converted = evaluate(
            spark, lambda value: text.parse_as(value, data_type), [*cases, None]
        )
    assert converted == [*cases.values(), None]


def test_parse_as_rejects_unsupported_types(spark):
    with pytest.raises(ValueError, match="timestamp"):
        text.parse_as(F.lit("x"), DataType.fromDDL("timestamp"))
