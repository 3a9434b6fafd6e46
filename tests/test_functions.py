"""Tests for the column functions that parse, split and format values."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assaylake.functions import fields, figures, parsing
from assaylake.functions.times import floor_time
from tests.comparing import parse_timestamp, collect_rows

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def check(frame):
    """Assert that an expression maps each key of `cases` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        input_df = frame(f"value {data_type}", [(value,) for value in cases])
        assert (
            dict(collect_rows(input_df.select("value", expression(F.col("value")))))
            == cases
        )

    return assert_cases


def test_parse_integer(check):
    valid = {
        "7": 7,
        "+07": 7,
        " -7\t\n": -7,
        "2147483647": 2**31 - 1,
        "0" * 40 + "1": 1,
    }
    invalid = [
        "2147483648",
        "2.0",
        "1e1",
        "3 pcs",
        "+",
        "",
        "٧",
        "\x007",
        "7\u2028",
        None,
    ]
    check(
        lambda text: parsing.parse_integer(text, "int"), valid | dict.fromkeys(invalid)
    )


def test_parse_money(check):
    valid = {
        "12": "12",
        " +.5 ": "0.5",
        "5.": "5",
        "0.005": "0.01",
        "0.004" + "9" * 60: "0",
        "1.5E+002": "150",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = [
        "9999999999999999.995",
        "12,50",
        "1d",
        "NaN",
        ".",
        "e5",
        "５",
        "1e-999999999",
        None,
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(parsing.parse_money, cases)


@few_examples
@given(st.lists(st.decimals(-(10**15), 10**15, places=4), min_size=30, max_size=60))
def test_parse_money_rounds_half_up(check, amounts):
    cent = Decimal("0.01")
    check(
        parsing.parse_money, {str(a): a.quantize(cent, ROUND_HALF_UP) for a in amounts}
    )


UNPARSEABLE_TIMES = [
    "2026-02-30",
    "0000-01-01",
    "14/03/2026",
    "09:15:00",
    "T09:15",
    "2026-06-01 tbc",
    "now",
    "",
    "2026-06-01 24:00",
    "2026-06-01 10:00:60",
    "2026-06-01 10:00:00 UTC",
    "1780805705198",
    None,
]


def test_parse_timestamp(check):
    valid = {
        "2026": parse_timestamp("2026-01-01"),
        " 2026-6-1 ": parse_timestamp("00:00"),
        "2026-06-01T7": parse_timestamp("07:00"),
        "2026-06-01 7:5:3": parse_timestamp("07:05:03"),
        "2026-06-01T10:00:00.9999999Z": parse_timestamp("10:00:00.999999"),
        "2026-06-02T01:30:00+02:00": parse_timestamp("23:30"),
    }
    check(parsing.parse_timestamp, valid | dict.fromkeys(UNPARSEABLE_TIMES))


def test_parse_date_ignores_timezone_offset(check):
    valid = {
        "2026-06-02T01:30:00+02:00": date(2026, 6, 2),
        "2024-2-29": date(2024, 2, 29),
    }
    check(parsing.parse_date, valid | dict.fromkeys(UNPARSEABLE_TIMES))


@few_examples
@given(st.lists(st.text("0126-+:.eETZ \t", max_size=24), min_size=50, max_size=100))
def test_parsers_never_raise_and_are_mutually_consistent(check, suffixes):
    def is_consistent(text):
        is_integer = parsing.parse_integer(text, "int").isNotNull()
        is_timestamp = parsing.parse_timestamp(text).isNotNull()
        return (is_timestamp == parsing.parse_date(text).isNotNull()) & (
            ~is_integer | parsing.parse_money(text).isNotNull()
        )

    check(
        is_consistent,
        {
            prefix + suffix: True
            for suffix in suffixes
            for prefix in ("", "2026-06-01 1")
        },
    )


def test_split_fields_uses_literal_separator_and_keeps_empty_fields(check):
    cases = {"a|b||": ["a", "b", "", ""], "": [""], '"a|b"': ['"a', 'b"']}
    check(lambda line: fields.split_fields(line, "|"), cases)


def test_split_csv(check):
    long_field = '"' + 'a,""' * 20_000 + '"'
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        ',"a,b","","say ""hi""","""",c': ["", "a,b", "", 'say "hi"', '"', "c"],
        '"$1\\",13" rug,"open': ["$1\\", '13" rug', '"open'],
        long_field: ['a,"' * 20_000],
    }
    check(fields.split_csv, cases)


def test_join_fields_keeps_null_positions_and_replaces_line_breaks(check):
    cases = {None: ",x", "a\r\nb": "a  b,x"}
    check(lambda value: fields.join_fields([value, F.lit("x")]), cases)


def test_floor_time_handles_boundaries_and_pre_epoch_timestamps(check):
    cases = {
        parse_timestamp("10:05"): parse_timestamp("10:05"),
        parse_timestamp("10:04:59.999999"): parse_timestamp("10:00"),
        parse_timestamp("1969-12-31 23:59:59.5"): parse_timestamp("1969-12-31 23:55"),
    }
    check(lambda ts: floor_time(ts, timedelta(minutes=5)), cases, "timestamp")


def test_revenue_text_rounds_half_to_even(check):
    cases = {
        "0.50": "0 €",
        "1234567.50": "1,234,568 €",
        f"{10**21 + 2}.50": f"{10**21 + 2:,} €",
    }
    check(
        figures.revenue_text, {Decimal(k): v for k, v in cases.items()}, "decimal(38,2)"
    )


def test_ratio_formatters_round_the_exact_quotient(frame):
    pairs = [
        (1, 8),
        (3, 8),
        (1, 400),
        (3, 400),
        (10**12 + 1, 2 * 10**14),
        (5, 5),
        (0, 3),
    ]
    a, b = F.col("a"), F.col("b")
    result_df = frame("a bigint, b bigint", [*pairs, (0, 0)]).select(
        figures.format_average_sale(a, b),
        figures.format_valid_rate(a, b),
        figures.safe_ratio(a, b, default=7),
    )
    exact_ratios = [Fraction(*pair) for pair in pairs]
    assert collect_rows(result_df) == [
        *(
            (f"{float(round(x, 2)):.2f} €", f"{float(round(100 * x, 1))}%", float(x))
            for x in exact_ratios
        ),
        ("0.00 €", "100%", 7.0),
    ]
