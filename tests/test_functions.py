from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from tests.rows import T0, create_df
from tillhouse.functions.keys import hash_bucket, row_key
from tillhouse.functions.numbers import parse_amount, parse_integer
from tillhouse.functions.people import (
    ZODIAC_SIGNS,
    age_band,
    age_on,
    parse_birth_date,
    decade,
    zodiac_sign,
)
from tillhouse.functions.text import count_disallowed_characters, is_blank, keywords
from tillhouse.functions.times import format_date, format_datetime, window_start


def assert_expression_results(spark, data_type, expression, expected):
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``expected`` to its value."""
    input_df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
    assert dict(map(tuple, input_df.select("x", expression).collect())) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_accepts_only_plain_decimal_notation(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid_cases = dict.fromkeys(
        ["", "N/A", "1e3", ".5", "5.", "1,5", "5\n", "٣", "- 1", "9" * 35, None]
    )
    valid_cases = {
        " 7 ": Decimal("7.00"),
        "+0.125": Decimal("0.13"),
        "-0.125": Decimal("-0.13"),
        "1.0049": Decimal("1.00"),
    }
    assert_expression_results(
        spark,
        "string",
        parse_amount("x"),
        valid_cases | invalid_cases | {"9" * 34: Decimal("9" * 34)},
    )
    assert_expression_results(
        spark,
        "string",
        parse_integer("x"),
        {" -12 ": -12, "+007": 7, "1.0": None, "9" * 30: None} | invalid_cases,
    )


def test_time_functions_use_utc_even_in_session_timezone_dst_gap(spark):
    dst_gap_ms = 1_741_487_400_000
    expected = {
        T0 - 1: "2025-02-28 23:59:59",
        dst_gap_ms: "2025-03-09 02:30:00",
        -1: "1969-12-31 23:59:59",
        None: None,
    }
    assert_expression_results(spark, "bigint", format_datetime("x"), expected)
    assert_expression_results(
        spark,
        "bigint",
        format_date("x"),
        {T0: "2025-03-01", -1: "1969-12-31", 2**62: None},
    )
    assert_expression_results(
        spark, "bigint", window_start("x", 3000), {2999: 0, 3000: 3000, -1: -3000}
    )


def test_keywords_extracts_alphanumeric_tokens(spark):
    expected = {
        " Red,CAFÉ　手机x2 ": ["red", "café", "手机x2"],
        "İz": ["i̇z"],
        "a_b": ["a", "b"],
        "": [],
        None: None,
    }
    assert_expression_results(spark, "string", keywords("x"), expected)


def test_detects_blank_text_and_counts_disallowed_characters(spark):
    assert_expression_results(
        spark,
        "string",
        is_blank("x"),
        {None: True, " \t\n": True, "　": False, "a": False},
    )
    assert_expression_results(
        spark,
        "string",
        count_disallowed_characters("x"),
        {'好[a-1]^"，': 0, "a b,c.": 3, "👍é\\": 3, "’”": 2, None: 0},
    )


def test_age_counts_completed_years(spark):
    expected = {
        date(2000, 2, 28): 1,
        date(2000, 2, 29): 0,
        date(1990, 12, 31): 10,
        None: None,
    }
    assert_expression_results(spark, "date", age_on("x", date(2001, 2, 28)), expected)
    assert_expression_results(
        spark,
        "int",
        age_band("x"),
        {17: None, 18: "18_24", 29: "25_29", 49: "40_49", 90: "50", None: None},
    )
    assert_expression_results(
        spark,
        "string",
        decade(parse_birth_date("x")),
        {"-1": 1960, "0": 1970, "N/A": None, "9" * 12: None},
    )


def test_zodiac_sign_boundary_dates(spark):
    signs = list(ZODIAC_SIGNS)
    start_date_cases = {
        date(2000, *start): sign for sign, start in ZODIAC_SIGNS.items()
    }
    end_date_cases = {
        start - timedelta(1): signs[signs.index(sign) - 1]
        for start, sign in start_date_cases.items()
    }
    assert_expression_results(
        spark,
        "date",
        zodiac_sign("x"),
        start_date_cases | end_date_cases | {None: None},
    )


def test_row_keys_and_hash_buckets(spark):
    def md5_hex(text):
        return md5(text.encode()).hexdigest()

    input_df = create_df(spark, "a string, b int, c string", [("é", 2, None)])
    keys = input_df.select(
        row_key("abc", "|"), row_key("ab", "", ["b"]), row_key("ab", hash_whole=True)
    ).first()
    assert tuple(keys) == ("é|2|", "é" + md5_hex("2"), md5_hex("é_2"))
    expected_buckets = {"hOT": "9000", "é": f"{int(md5_hex('é')[-3:], 16) % 7:04}"}
    assert_expression_results(
        spark, "string", hash_bucket("x", 7, {"Hot": "9000"}), expected_buckets
    )
    with pytest.raises(ValueError, match="aren't part"):
        row_key(["a"], hashed_fields=["b"])
    with pytest.raises(ValueError, match="4096"):
        hash_bucket("x", 5000, {})
