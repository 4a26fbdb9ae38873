"""Sentiment scoring and mood classification for descriptions and tags, with diagnostic reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions.moods import mood_bucket
from reelkit.functions.sentiment import compound_score, lowercase_tokens, tokenize
from reelkit.operators.frames import prevent_filter_pushdown, ensure_parallelism
from reelkit.operators.joins import join_lookup
from reelkit.operators.lexicon import Lexicon
from reelkit.operators.ordering import top_per_group

SCORE_SCALE = 10_000
PERCENTILES = (5, 25, 50, 75, 95)


def to_fixed_point(score_column: str) -> Column:
    """Convert a score with four decimal places to a fixed-point integer for exact sums and binning."""
    return F.expr(f"bigint(rint({score_column} * {SCORE_SCALE}))")


def score_sentiment(df: DataFrame, text_column: str, lexicon: Lexicon) -> DataFrame:
    """Add the ``compound`` sentiment score of ``text_column``. Rows are scored independently and need no key."""
    prepared_df, lookup = lexicon.attach(df, text_column, tokenize(text_column))
    return prepared_df.select(
        *df.columns, compound_score(text_column, lookup).alias("compound")
    )


def score_catalog(catalog: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the ``compound`` score and the ``mood`` of every description."""
    scored = score_sentiment(ensure_parallelism(catalog), "nf_description", lexicon)
    return prevent_filter_pushdown(scored, ["compound"]).withColumn(
        "mood", mood_bucket("compound")
    )


def tag_moods(tags: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Classify each movie's mood from the mean of its non-zero tag sentiment scores."""
    user_tags = prevent_filter_pushdown(tags.select("user_id", "movie_id", "tag"))
    user_tags = user_tags.filter("movie_id IS NOT NULL AND tag IS NOT NULL").distinct()
    scaled_score = to_fixed_point("compound")
    n_scored = F.count_if(scaled_score != 0)
    mean = F.coalesce(
        F.try_divide(F.sum(scaled_score), n_scored * SCORE_SCALE), F.lit(0.0)
    )
    return (
        score_sentiment(user_tags, "tag", lexicon)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_tags"),
            n_scored.alias("n_scored"),
            mean.alias("avg_compound"),
        )
        .withColumn("mood", mood_bucket("avg_compound"))
    )


def top_sentiment_words(
    scored: DataFrame, lexicon_table: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` words with a valence per mood, ranked by the number of descriptions containing them."""
    # Sorting makes duplicate tokens adjacent, so titles can be counted by first occurrence without a distinct.
    tokenized = scored.selectExpr(
        "mood", f"sort_array({lowercase_tokens(tokenize('nf_description'))}) AS words"
    )
    occurrences = tokenized.select(
        "*", F.posexplode_outer("words").alias("position", "token")
    ).selectExpr("mood", "token", "NOT get(words, position - 1) <=> token AS is_first")
    valences = lexicon_table.filter("valence IS NOT NULL").select("token", "valence")
    counts = (
        join_lookup(occurrences, valences, "token")
        .groupBy("mood", "token", "valence")
        .agg(F.count_if("is_first").alias("n_titles"), F.count("*").alias("n_uses"))
    )
    ranked = top_per_group(
        counts, ["mood"], [F.desc("n_titles"), "token"], n, "word_rank"
    )
    return ranked.select("mood", "word_rank", "token", "valence", "n_titles", "n_uses")


def mood_distribution_by_decade(titles: DataFrame) -> DataFrame:
    """Compute each mood's share of titles and mean score per main category and decade."""
    year = F.col("release_year")
    mood_stats = (
        titles.filter(year > 0)
        .groupBy("main_cat", (year - year % 10).alias("release_decade"), "mood")
        .agg(F.count("*").alias("n_titles"), F.avg("compound").alias("avg_compound"))
    )
    category_decade_window = Window.partitionBy("main_cat", "release_decade")
    return mood_stats.withColumn(
        "mood_share", F.col("n_titles") / F.sum("n_titles").over(category_decade_window)
    )


def sentiment_quantiles(
    titles: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate, non-interpolated score percentiles per main category, with a rank error of 0.01%."""
    quantiles = F.percentile_approx(
        "compound", [percent / 100 for percent in percentiles], 10_000
    )
    return (
        titles.groupBy("main_cat")
        .agg(F.lit(list(percentiles)).alias("pct"), quantiles.alias("compound"))
        .select("main_cat", F.inline(F.arrays_zip("pct", "compound")))
    )
