"""Tests for column expressions against known cases and Python's exact arithmetic. Malformed inputs are synthetic."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, transform

from ringup.functions import csv_text
from ringup.functions.aggregates import set_fingerprint
from ringup.functions.codes import (
    check_digit_status,
    to_pos_code,
    without_leading_zeros,
)
from ringup.functions.dates import leading_date, utc_day
from ringup.functions.numbers import count_ratio, divide_by_count
from ringup.functions.text import words
from ringup.rules import DEFAULT_RULES
from tests.support.compare import collect_sorted_rows
from tests.support.rows import table


def assert_column_mapping(spark, function, cases, data_type="string"):
    input_df = table(spark, {"value": data_type}, [(value,) for value in cases])
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def test_leading_date(spark):
    cases = {
        "2024-01-10 14:30:00": date(2024, 1, 10),
        "2024/1/5": date(2024, 1, 5),
        "2024-01-10T23:30:00-08:00": date(2024, 1, 10),
        "2024-02-29": date(2024, 2, 29),
        "2025-02-30": None,
        "2025-13-01": None,
        "03/04/2025": None,
        " 2024-01-10": None,
        "2024-01": None,
        "pending": None,
        "": None,
        None: None,
    }
    assert_column_mapping(spark, leading_date, cases)


def test_utc_day_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    end_of_utc_day = lit(datetime(2025, 3, 6, 23, 59, 59, tzinfo=UTC))
    assert spark.range(1).select(utc_day(end_of_utc_day)).first()[0] == date(2025, 3, 6)


def test_strips_last_character_from_long_codes_only(spark):
    cases = {
        "12345678": "12345678",
        "123456789": "12345678",
        " 12345678": " 1234567",
        "": "",
        None: None,
    }
    assert_column_mapping(spark, lambda code: to_pos_code(code, DEFAULT_RULES), cases)


def test_strips_leading_zeros_from_numeric_codes_only(spark):
    cases = {
        "0041": "41",
        "000": "0",
        "0": "0",
        "400": "400",
        "00A1": "00A1",
        "0041 ": "0041 ",
        "01\n": "01\n",
    }
    assert_column_mapping(spark, without_leading_zeros, cases)


def test_check_digit_status(spark):
    cases = {
        "123456789012": "valid",
        "123456789013": "invalid",
        "0" * 5000: "valid",
        "12345678": "short",
        "7.31E+11": "malformed",
        "123456789012\n": "malformed",
        "": "malformed",
    }
    assert_column_mapping(
        spark, lambda code: check_digit_status(code, DEFAULT_RULES), cases
    )


def test_words(spark):
    cases = {
        "Crème  BRÛLÉE, crème 12oz": ["crème", "brûlée", "12oz"],
        "it's_½": ["it", "s"],
        "--": [],
        None: None,
    }
    assert_column_mapping(spark, words, cases)


def test_count_ratio_rounds_half_to_even(spark):
    grid = spark.range(200 * 200).selectExpr("id DIV 200 + 1 AS a", "id % 200 + 1 AS b")
    for a, b, ratio in collect_sorted_rows(
        grid.withColumn("ratio", count_ratio(col("a"), col("b")))
    ):
        assert ratio == float(round(Fraction(a, b), 2))


@pytest.mark.parametrize("places", [2, 8])
def test_divide_by_count_is_exact(spark, places):
    rng = random.Random(places)
    cases = [
        (Decimal(rng.randrange(10**6)) / 10**4, rng.choice([1, 2, 3, 7, 8, 32, 160]))
        for _ in range(3000)
    ]
    cases += [
        (Decimal("5000000.0001"), 10**9),
        (Decimal("99999999999999999.9950"), 1),
        (Decimal(0), 5),
    ]
    input_df = table(spark, {"amount": "decimal(38,4)", "pairs": "bigint"}, cases)
    quotient = divide_by_count(col("amount"), col("pairs"), places)
    for amount, pair_count, result in collect_sorted_rows(
        input_df.withColumn("quotient", quotient)
    ):
        assert Fraction(result) == round(Fraction(amount) / pair_count, places)


def test_fingerprint_depends_on_content_only(spark):
    codes_by_group = {1: "ab", 2: "ba", 3: "abc", 4: "a", 5: ["a", None], 6: ["ab"]}
    rows = [(group, code) for group, codes in codes_by_group.items() for code in codes]
    fingerprints = dict(
        table(spark, {"id": "int", "code": "string"}, rows)
        .groupBy("id")
        .agg(set_fingerprint("code"))
        .collect()
    )
    assert fingerprints[1] == fingerprints[2] and fingerprints[4] == fingerprints[5]
    assert len(set(fingerprints.values())) == 4


def test_records_are_split_only_outside_quotes(spark):
    cases = {
        "\ufeffa,b\r\n\r\nc\n\n": ["a,b", "c"],
        'a,"x\r\n\ny"\nb': ['a,"x\r\n\ny"', "b"],
        "a\rb\n \n": ["a\rb", " "],
        'a,"open\nb': ['a,"open', "b"],
        '12" pie,a\n"b",c': ['12" pie,a', '"b",c'],
        "\ufeff\n": [],
        None: None,
    }
    assert_column_mapping(spark, csv_text.records, cases)


def test_fields_are_split_and_unquoted(spark):
    long_field = 'say ""hi"", ' * 50_000
    cases = {
        'a,"b,c","d""e",,""': ["a", "b,c", 'd"e', "", ""],
        ",": ["", ""],
        f'"{long_field}",z': [long_field.replace('""', '"'), "z"],
    }
    assert_column_mapping(
        spark,
        lambda record: transform(csv_text.split_fields(record), csv_text.unquote),
        cases,
    )
