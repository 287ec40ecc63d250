"""Tests for number parsing, rounding and formatting, and text normalization."""

import random
import sys
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from mealmill.functions import analysis as fields
from mealmill.functions.dates import utc_day, week_start
from mealmill.functions.numbers import (
    decimal_text,
    integer_text,
    round_binary,
    round_total,
)
from mealmill.functions.text import WHITE_SPACE, fold, term_set
from tests.support import make_analysis, at, index_by_key

# Input string -> expected value from the (statistics, card, chart, score) parsers.
NUMBER_PARSING_CASES = {
    "7": (7.0, 7, 7.0, 7.0),
    "12.5g": (12.5, 12, 12.5, 0.0),
    "12 grams": (12.0, 12, None, 0.0),
    "12G": (12.0, 12, None, 0.0),
    "1,250 kcal": (1250.0, 1250, None, 0.0),
    "12,5 g": (125.0, 125, None, 0.0),
    "200-300": (200.0, 200, None, 0.0),
    "7/10": (7.0, 7, None, 0.0),
    "7d": (7.0, 7, None, 0.0),
    "0x1p3": (0.0, 0, None, 0.0),
    "1_0": (1.0, 1, None, 0.0),
    ".5g": (5.0, 5, 0.5, 0.0),
    "5.": (5.0, 5, 5.0, 5.0),
    "-5": (5.0, 5, -5.0, -5.0),
    "\u3000+8\xa0\n": (8.0, 8, 8.0, 8.0),
    "1e3": (1.0, 1, 1000.0, 1000.0),
    "1e999": (1.0, 1, None, 0.0),
    "NaN": (0.0, 0, None, 0.0),
    "२५०": (250.0, 250, 250.0, 250.0),
    "２.５": (2.5, 2, 2.5, 2.5),
    "٤𝟚": (42.0, 42, 42.0, 42.0),
    "9223372036854775807": (2.0**63, 2**63 - 1, 2.0**63, 2.0**63),
    "9223372036854775808": (2.0**63, 0, 2.0**63, 2.0**63),
    "N/A": (0.0, 0, None, 0.0),
    "": (0.0, 0, None, 0.0),
    None: (0.0, 0, 0.0, 0.0),
}


def evaluate(spark, function, inputs, data_type):
    df = spark.createDataFrame(list(enumerate(inputs)), f"id int, value {data_type}")
    results = index_by_key(
        df.select("id", function(col("value")).alias("result")), "id"
    )
    return [results[i]["result"] for i in range(len(inputs))]


def apply_number_parsers(history):
    parsed_columns = [
        fields.amount("fat"),
        fields.nutrient_integer("fat"),
        fields.parse_strict_grams("fat"),
        fields.score(),
    ]
    return [
        tuple(row)
        for row in history.orderBy("analysis_id").select(*parsed_columns).collect()
    ]


def test_number_parsers_handle_string_inputs(table):
    rows = [
        make_analysis(i, nutrients={"fat": text}, health_score=text)
        for i, text in enumerate(NUMBER_PARSING_CASES)
    ]
    assert (
        dict(
            zip(NUMBER_PARSING_CASES, apply_number_parsers(table("meal_history", rows)))
        )
        == NUMBER_PARSING_CASES
    )


def test_json_numbers_preserve_sign_and_fraction(table):
    numbers = [-5.5, 1e30, 2.0**63]
    rows = [
        make_analysis(i, nutrients={"fat": "1"}, nutrients_num={"fat": number})
        for i, number in enumerate(numbers)
    ]
    assert apply_number_parsers(table("meal_history", rows)) == [
        (-5.5, -5, -5.5, 0.0),
        (1e30, 0, 1e30, 0.0),
        (2.0**63, 0, 2.0**63, 0.0),
    ]


def test_round_binary_matches_python_round(spark):
    rng = random.Random(1)
    numbers = (
        [step / 20 for step in range(-2000, 2000)]
        + [rng.uniform(-1e6, 1e6) for _ in range(500)]
        + [1e300, 1e-9]
    )
    assert evaluate(spark, round_binary, numbers, "double") == [
        round(number, 1) for number in numbers
    ]


def test_round_total_rounds_half_away_from_zero_despite_float_error(spark):
    assert evaluate(
        spark, round_total, [0.25, -0.25, 0.35, 0.15 + 0.3, 0.449], "double"
    ) == [0.3, -0.3, 0.4, 0.5, 0.4]


def test_decimal_text_avoids_scientific_notation(spark):
    numbers = [12.0, 0.25, -1.5, 1e7, 12345678.9, 1e-4, -1.25e-7, 1e22]
    fixed_point = [format(Decimal(repr(number)), "f") for number in numbers]
    assert evaluate(spark, decimal_text, numbers, "double") == [
        text if "." in text else text + ".0" for text in fixed_point
    ]


def test_integer_text_truncates_toward_zero(spark):
    numbers = [300.9, -0.5, -7.9, 1e7, 1e20]
    assert evaluate(spark, integer_text, numbers, "double") == [
        str(int(number)) for number in numbers
    ]


def test_whitespace_matches_python_except_separator_control_chars():
    assert set(WHITE_SPACE) | set("\x1c\x1d\x1e\x1f") == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_fold_lowercases_trims_and_preserves_accents(spark):
    texts = [
        WHITE_SPACE + "Pad  THAI" + WHITE_SPACE,
        "Cre\u0302pe",
        "CRÊPE",
        "ΓΥΡΟΣ",
        "İ",
        "\u200bx",
        "😀 ",
        " ",
        "",
    ]
    assert evaluate(spark, fold, texts, "string") == [
        text.lower().strip() for text in texts
    ]


def test_term_set_drops_nulls_blanks_and_duplicates(spark):
    lists = [["Salt", None, " ", "egg", " SALT\t"], [], None]
    assert evaluate(spark, term_set, lists, "array<string>") == [
        ["egg", "salt"],
        [],
        [],
    ]


def test_days_and_weeks_are_utc(spark):
    timestamps = [
        at(microseconds=-1),
        at(),
        at(days=6, hours=23),
        at(days=-20100, seconds=1),
    ]
    days = [date(2025, 1, 5), date(2025, 1, 6), date(2025, 1, 12), date(1969, 12, 26)]
    mondays = [
        date(2024, 12, 30),
        date(2025, 1, 6),
        date(2025, 1, 6),
        date(1969, 12, 22),
    ]
    assert evaluate(spark, utc_day, timestamps, "timestamp") == days
    assert evaluate(spark, week_start, timestamps, "timestamp") == mondays
