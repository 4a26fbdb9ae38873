"""Tests for column expressions against hand-computed results. The malformed values are synthetic."""

import math
import re
import unicodedata
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from reelkit.functions import categories, moods, parsing, times, titles, vectors
from reelkit.functions.expressions import constant_expr, string_literal
from tests.support import evaluate_expression, create_df


def assert_cases(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_to_integer_matches_reference_regex_on_short_strings(spark):
    texts = [
        "".join(characters)
        for length in range(5)
        for characters in product("01+-. \x01e", repeat=length)
    ]
    expected = {
        text: int(text) if re.fullmatch(r" *[+-]?[01]+ *", text) else None
        for text in texts
    }
    assert_cases(spark, parsing.to_integer("value"), expected)


def test_to_integer_returns_null_on_overflow(spark):
    assert_cases(
        spark,
        parsing.to_integer("value"),
        {str(2**63 - 1): 2**63 - 1, str(2**63): None, "٣": None, None: None},
    )
    assert_cases(
        spark,
        parsing.to_integer("value", "int"),
        {"\t-2147483648\n": -(2**31), "2147483648": None},
    )


def test_to_number_accepts_only_finite_decimals(spark):
    valid_cases = {"4": 4.0, "3.5": 3.5, " .5 ": 0.5, "4.": 4.0, "-35E-1": -3.5}
    invalid_cases = dict.fromkeys(
        ["3,5", "n/a", "1d", "1.f", "0x1p2", "NaN", "Infinity", "1e999", ".", "", None]
    )
    assert_cases(spark, parsing.to_number("value"), valid_cases | invalid_cases)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2019-02-29", "2019-2-3", "2019-01-01 ", "2019-01-01T00", "0000-01-01", "2019"]
    )
    assert_cases(
        spark,
        parsing.parse_date("value"),
        {"2020-02-29": date(2020, 2, 29)} | invalid_cases,
    )


def test_epoch_repair_keeps_only_digits(spark):
    cases = {
        '1500000000"': 1_500_000_000,
        "-12.5": 125,
        "n/a": None,
        "9" * 20: None,
        None: None,
    }
    assert_cases(spark, parsing.repair_epoch("value"), cases)


def test_time_conversions_use_utc_regardless_of_session_timezone(spark):
    seconds = F.unix_seconds(times.epoch_to_timestamp("value"))
    assert_cases(
        spark, seconds, {0: 0, times.MAX_EPOCH_SECONDS + 1: None, 2**62: None}, "bigint"
    )
    assert_cases(
        spark,
        F.unix_seconds(times.date_to_timestamp("value")),
        {date(1970, 1, 2): 86_400},
        "date",
    )
    month = times.utc_month("timestamp_seconds(value)")
    assert_cases(spark, month, {-1: date(1969, 12, 1), 0: date(1970, 1, 1)}, "bigint")


def test_extracts_year_from_title(spark):
    raw_titles = [
        "Harbor (1995) ",
        "Harbor (1984) (2001) cut",
        "Harbor",
        "Harbor (19955)",
        "(1984)\nHarbor (2001)",
    ]
    assert evaluate_expression(
        spark, titles.extract_last_year("value"), raw_titles
    ) == [1995, 2001, None, None, 2001]
    assert evaluate_expression(
        spark, titles.extract_trailing_year("value"), raw_titles
    ) == [1995, None, None, None, 2001]


def test_canonical_title(spark):
    cases = {
        " The Harbor (1995)": "harbor",
        "Harbor, The (1995)": "harborthe",
        "The A Team": "ateam",
        "Theory 9": "theory9",
        "The (1995)": "the",
        "Café": "caf",
        "海": "",
    }
    assert_cases(spark, titles.canonical_title("value"), cases)


def test_relaxed_title_matches_nfd_normalization(spark):
    def normalize_with_nfd(title):
        text = re.sub(
            r", (the|a|an)\Z", "", unicodedata.normalize("NFD", title.lower())
        )
        return re.sub("[^a-z0-9]", "", re.sub(r"\A *(the|a|an) +", "", text))

    decomposable = "".join(
        c for c in map(chr, range(0x80, 0xD800)) if unicodedata.decomposition(c)
    )
    raw_titles = [
        "Harbor, The",
        "The End, A",
        "Thé Dansant",
        "Voilà, À",
        "Café",
        "Ærø",
        decomposable,
    ]
    assert evaluate_expression(spark, titles.relaxed_title("value"), raw_titles) == [
        normalize_with_nfd(title) for title in raw_titles
    ]


def test_genre_splitting_and_defaults(spark):
    assert_cases(
        spark,
        categories.split_genres("value"),
        {"A||A|": ["A", "", "A", ""], "": None, None: None},
    )
    defaults = {None: "General", "(no genres listed)": "General", "Horror": "Horror"}
    assert_cases(spark, categories.genres_or_default("value"), defaults)


def test_main_category_applies_first_matching_rule_to_text_before_comma(spark):
    cases = {
        "Action|Comedy|Drama": "Drama",
        "Horror, Dramas": "Horror",
        "CRIME": "Thriller",
        "Sci-Fi": "SciFiFantasy",
    }
    assert_cases(
        spark,
        categories.main_category("value"),
        cases | dict.fromkeys(["Comedies", "", None], "General"),
    )
    assert_cases(
        spark,
        categories.main_category("value", {"Kids'": ["kid's"]}),
        {"Kid's TV": "Kids'"},
    )


def test_mood_thresholds(spark):
    scores = [-0.35, -0.3499, 0.1499, 0.15, 0.4499, 0.45, None]
    expected = [
        "Dark",
        "Neutral",
        "Neutral",
        "Positive",
        "Positive",
        "Inspirational",
        None,
    ]
    assert (
        evaluate_expression(spark, moods.mood_bucket("value"), scores, "double")
        == expected
    )


def test_mood_set_aggregation_and_membership(spark):
    moods_df = create_df(spark, "mood string", ("Positive",), ("Dark",), ("Dark",))
    mood_set_df = moods_df.agg(moods.collect_mood_set("mood").alias("moods"))
    result_df = mood_set_df.select(
        moods.mood_set_to_array("moods"),
        moods.has_mood("moods", "Dark"),
        moods.has_mood("moods", "Neutral"),
    )
    assert tuple(result_df.first()) == (["Dark", "Positive"], True, False)


def test_cyclic_year_encoding(spark):
    encoded_year = F.expr(vectors.assemble_vector(vectors.encode_cyclic_year("value")))
    assert evaluate_expression(spark, encoded_year, [2000, 2010], "int") == [
        [0, 1],
        pytest.approx([math.sin(1), math.cos(1)]),
    ]


def test_valid_vector_requires_expected_length_and_finite_values(spark):
    candidates = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        None,
    ]
    validity_flags = evaluate_expression(
        spark, F.expr(vectors.is_valid_vector("value", 2)), candidates, "array<double>"
    )
    assert [bool(flag) for flag in validity_flags] == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_sql_literals_preserve_special_characters(spark):
    text = 'it\'s \\ "${env:HOME}" \n 🎞 \\u0041 %_ --'
    row = (
        spark.range(1)
        .selectExpr(string_literal(text), constant_expr([text], "array<string>"))
        .first()
    )
    assert tuple(row) == (text, [text])
