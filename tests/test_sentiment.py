"""Tests for sentiment scoring rules against hand-calculated valence sums."""

import math

import pytest

from reelkit import schemas
from reelkit.operators.lexicon import Lexicon
from reelkit.operators.polarity import score_polarity
from reelkit.operators.sentiment import score_sentiment
from reelkit.sources.landing import LandingTables
from tests.awkward import LEXICON
from tests.support import create_df, get_physical_plan, collect_sorted_rows

# Expected valence sum for each text under the rules shared by both scorers.
VALENCE_SUMS = {
    None: 0,
    "": 0,
    "an unknown tale!!!": 0,
    "(good),": 1.9,
    "a GOOD tale": 1.9 + 0.733,
    "A GOOD TALE": 1.9,
    "very grim": -2.7 - 0.293,
    "slightly very very good": 1.9 + 0.293 * (1 + 0.95 - 0.9),
    "very old old old good": 1.9,
    "not ... good": 1.9 * -0.74,
    "isn't not very good": (1.9 + 0.293) * 0.74**2,
    "good, BUT grim but calm": 1.9 * 0.5 + (0.3 + 0.733) + (-2.7 + 0.3 + 0.7) * 1.5,
    "bad!!!!!!": -1.9 - 4 * 0.292,
    "good calm bad naïve warm-hearted not calm": 0.7 - 0.7 * 0.74,
    "good warm-hearted bad naïve!": 0,
    "very plain, endless": 0,
    "tale " * 5_000 + "joyful": 2.9,
}
FULL_RULE_VALENCE_SUMS = {
    "it is the bomb": 3.0,
    "the bombs": 0,
    "not TO DIE FOR": (3.0 + 0.733) * -0.74,
    "nice :) ok :-(.": 0,
    "sad :'(": -2.5,
    "ratio 3:)": 0,
    "kind of good": 1.9 - 0.293,
    "never so good": 1.9 * 1.25,
    "the least good": 1.9 * -0.74,
    "at least good": 1.9,
    "least good, calm, joyful": 1.9 * -0.74 + 0.7 + 2.9,
    "the least of good tales": 1.9,
    "never been so good": 1.9 * 1.25,
    "never this very good": (1.9 + 0.293) * 1.25,
    "never once been so good": 1.9,
    "=) xD :p": 2.0 + 2.5 + 1.0,
    "😀😊😍 👍🏽 ❤️": 2.5 + 2.0 + 3.0 + 2.0 + 3.0,
    "😢😭😡👎": -2.5 - 2.5 - 3.0 - 2.0,
    "wouldn’t be good": 1.9 * -0.74,
    "no good": 1.9 * -0.74,
    "a VERY good one": 1.9 + 0.293 + 0.733,
    "“good”…": 1.9,
    "good?": 1.9,
    "good???": 1.9 + 3 * 0.18,
    "bad?????": -1.9 - 0.96,
    "so\N{BROKEN HEART}": -3.0,
}


def expected_compound_scores(valence_sums):
    return {
        text: pytest.approx(round(total / math.sqrt(total**2 + 15), 4), abs=1e-12)
        for text, total in valence_sums.items()
    }


def texts(spark, values):
    return create_df(spark, "text string", *((text,) for text in values))


@pytest.fixture
def lexicon_table(spark):
    return create_df(spark, schemas.SENTIMENT_LEXICON, *LEXICON)


def test_score_sentiment_applies_basic_rules(spark, lexicon_table):
    valence_sums = VALENCE_SUMS | {"no good": -0.6 + 1.9 * -0.74, "“good”": 0}
    assert dict(
        score_sentiment(
            texts(spark, valence_sums), "text", Lexicon(lexicon_table)
        ).collect()
    ) == expected_compound_scores(valence_sums)


def test_scoring_avoids_shuffles_and_python_udfs(spark, awkward_tables, lexicon_table):
    tags_df = LandingTables(spark, awkward_tables).ml_tags()
    plan = get_physical_plan(score_sentiment(tags_df, "tag", Lexicon(lexicon_table)))
    assert "Exchange" not in plan and "Python" not in plan


def test_large_lexicon_falls_back_to_join_with_same_scores(
    spark, awkward_tables, lexicon_table
):
    tags_df = LandingTables(spark, awkward_tables).ml_tags()
    joined_df = score_sentiment(tags_df, "tag", Lexicon(lexicon_table, max_shipped=3))
    assert "Join" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        score_sentiment(tags_df, "tag", Lexicon(lexicon_table))
    )


def test_empty_lexicon_scores_zero(spark):
    scored_df = score_sentiment(
        texts(spark, ["good!"]),
        "text",
        Lexicon(create_df(spark, schemas.SENTIMENT_LEXICON)),
    )
    assert collect_sorted_rows(scored_df) == [("good!", 0.0)]


def test_score_polarity_applies_full_rules(spark, lexicon_table):
    valence_sums = VALENCE_SUMS | FULL_RULE_VALENCE_SUMS
    rows_by_text = {
        row.text: row
        for row in score_polarity(
            texts(spark, [*valence_sums, "good old grim"]), "text", lexicon_table
        ).collect()
    }
    assert {
        text: rows_by_text[text].compound for text in valence_sums
    } == expected_compound_scores(valence_sums)
    mixed_row = rows_by_text["good old grim"]
    null_row = rows_by_text[None]
    assert (mixed_row.positive, mixed_row.neutral, mixed_row.negative) == pytest.approx(
        (2.9 / 7.6, 1 / 7.6, 3.7 / 7.6), abs=5e-4
    )
    assert (null_row.positive, null_row.neutral, null_row.negative, null_row.mood) == (
        0,
        0,
        0,
        "Neutral",
    )


def test_lexicon_overrides_built_in_vocabulary(spark):
    lexicon_df = create_df(
        spark, schemas.SENTIMENT_LEXICON, (":)", -1.0, None), ("smiling", 0.5, None)
    )
    valence_sums = {
        ":)": -1.0,
        "\N{WHITE SMILING FACE}": 2.0,
        "\N{BLACK SMILING FACE}": 0.5,
    }
    assert dict(
        score_polarity(texts(spark, valence_sums), "text", lexicon_df)
        .select("text", "compound")
        .collect()
    ) == expected_compound_scores(valence_sums)


def test_score_polarity_uses_custom_phrases_and_emoji_meanings(spark, lexicon_table):
    rows = [
        ("over the moon", 3.0, None),
        ("over the", -1.0, None),
        ("o.o", -0.5, None),
        ("never", None, "negator"),
    ]
    phrases_df = create_df(
        spark, schemas.SENTIMENT_LEXICON, *rows, ("a tad", None, "dampener")
    )
    emoji_meanings_df = create_df(spark, schemas.EMOJI_MEANINGS, ("🔥", "grim blaze"))
    valence_sums = {
        "Over\tthe moon": 3.0,
        "over the hill": -1.0,
        "O.o": -0.5,
        "a tad good": 1.9 - 0.293,
        "🔥": -2.7,
    }
    valence_sums |= {"never been good": 1.9 * -0.74, "never been so good": 1.9 * 1.25}
    scored_df = score_polarity(
        texts(spark, valence_sums), "text", lexicon_table, phrases_df, emoji_meanings_df
    )
    assert dict(
        scored_df.select("text", "compound").collect()
    ) == expected_compound_scores(valence_sums)


def test_basic_rules_ignore_unsupported_modifier_types(spark):
    lexicon = Lexicon(
        create_df(
            spark,
            schemas.SENTIMENT_LEXICON,
            ("so", None, "amplifier"),
            ("good", 2.0, None),
        )
    )
    assert collect_sorted_rows(
        score_sentiment(texts(spark, ["so good"]), "text", lexicon)
    ) == [("so good", 0.4588)]
