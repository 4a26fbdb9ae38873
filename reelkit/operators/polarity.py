"""Sentiment scoring with the full rule set, which also handles idioms, emoticons, emoji and special negations.

Most of the additions are vocabulary. Each phrase is tokenized as a single token, so that phrases and
symbols can simply be added to the lexicon.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit import schemas
from reelkit.functions.moods import mood_bucket
from reelkit.functions.parsing import is_finite
from reelkit.functions.sentiment import (
    EMOJI_RANGES,
    lowercase_tokens,
    polarity_scores,
    tokenize,
    tokenize_rich,
)
from reelkit.operators.frames import (
    collect_bounded,
    ensure_parallelism,
    create_small_df,
)
from reelkit.operators.informal import IDIOMS, MODIFYING_PHRASES, SYMBOLS
from reelkit.operators.lexicon import Lexicon

MAX_PHRASES = 10_000


def score_polarity(
    df: DataFrame,
    text_column: str,
    lexicon_table: DataFrame,
    phrases: DataFrame | None = None,
    emoji_meanings: DataFrame | None = None,
) -> DataFrame:
    """Add ``compound`` and ``mood``, and the ``positive``, ``neutral`` and ``negative`` proportions of each text.

    ``phrases`` lists additional idioms, emoticons and modifiers in the lexicon's schema, and ``emoji_meanings`` maps
    emoji to text as ``(emoji, meaning)``. Supplied tables take precedence over the built-in vocabulary, and an
    unlisted emoji is scored from the words in its Unicode name.
    """
    spark = df.sparkSession
    special_tokens = [*IDIOMS, *MODIFYING_PHRASES, *filter(str.isascii, SYMBOLS)]
    layers = [
        _score_emoji_meanings(_unicode_names(spark), lexicon_table),
        _built_in_vocabulary(spark),
        lexicon_table,
    ]
    if emoji_meanings is not None:
        layers.append(_score_emoji_meanings(emoji_meanings, lexicon_table))
    if phrases is not None:
        layers.append(phrases)
        special_tokens += [
            row.token for row in collect_bounded(phrases, MAX_PHRASES, "phrases")
        ]
    tokens_sql = tokenize_rich(text_column, special_tokens)
    texts, lookup_sql = Lexicon(reduce(_apply_overrides, layers)).attach(
        ensure_parallelism(df), text_column, tokens_sql
    )
    scores = F.inline(F.array(polarity_scores(text_column, tokens_sql, lookup_sql)))
    return texts.select(*df.columns, scores).withColumn("mood", mood_bucket("compound"))


def _built_in_vocabulary(spark: SparkSession) -> DataFrame:
    valence_rows = [
        {"token": token, "valence": valence}
        for token, valence in (IDIOMS | SYMBOLS).items()
    ]
    modifier_rows = [
        {"token": token, "modifier_kind": kind}
        for token, kind in MODIFYING_PHRASES.items()
    ]
    return create_small_df(
        spark, valence_rows + modifier_rows, schemas.SENTIMENT_LEXICON
    )


def _unicode_names(spark: SparkSession) -> DataFrame:
    symbols = (chr(code_point) for block in EMOJI_RANGES for code_point in block)
    names = (
        {"emoji": symbol, "meaning": unicodedata.name(symbol, "")} for symbol in symbols
    )
    return create_small_df(spark, names, schemas.EMOJI_MEANINGS)


def _score_emoji_meanings(meanings: DataFrame, lexicon_table: DataFrame) -> DataFrame:
    words = meanings.selectExpr(
        "emoji", f"explode({lowercase_tokens(tokenize('meaning'))}) AS token"
    )
    valences = (
        words.join(lexicon_table.filter(is_finite("valence")), "token")
        .groupBy("emoji")
        .sum("valence")
    )
    return valences.toDF("token", "valence").withColumn(
        "modifier_kind", F.lit(None).cast("string")
    )


def _apply_overrides(defaults: DataFrame, table: DataFrame) -> DataFrame:
    return defaults.join(table, "token", "left_anti").unionByName(table)
