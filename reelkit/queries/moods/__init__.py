"""Queries for catalog sentiment, moods and main categories, and the playlists and reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit import tables
from reelkit.operators import playlists, polarity, sentiment
from reelkit.operators.catalog import with_main_category
from reelkit.queries.workspace import Workspace


def sentiment_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each catalog description, classify it as one of four moods, and write the scored catalog."""
    return Workspace(spark, folder).build(tables.SCORED_CATALOG)


def full_rule_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score each description with the full rule set, including idioms, emoticons, emoji and special-case negations."""
    workspace = Workspace(spark, folder)
    return polarity.score_polarity(
        workspace.catalog, "nf_description", workspace.landing.sentiment_lexicon()
    )


def blurb_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score each informal blurb with the full rule set and the supplied idioms, emoticons and emoji."""
    landing = Workspace(spark, folder).landing
    lexicons = (
        landing.sentiment_lexicon(),
        landing.sentiment_phrases(),
        landing.emoji_meanings(),
    )
    return polarity.score_polarity(landing.title_blurbs(), "description", *lexicons)


def main_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Map each movie's free-form category list to one of eleven main categories."""
    return with_main_category(Workspace(spark, folder).catalog).select(
        "item_id", "categories", "main_cat"
    )


def mood_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the top 100 movies per mood. Does not require a cluster model."""
    workspace = Workspace(spark, folder)
    columns = (
        "mood",
        "rank_in_mood",
        "item_id",
        "nf_title",
        "compound",
        "release_year",
        "categories",
    )
    workspace.warehouse.replace(
        tables.MOOD_PLAYLISTS, playlists.top_by_mood(workspace.scored).select(*columns)
    )
    return workspace.warehouse.read(tables.MOOD_PLAYLISTS)


def mood_genre_decades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mood distribution by genre and decade."""
    return sentiment.mood_distribution_by_decade(Workspace(spark, folder).titles)


def mood_driving_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lexicon words with the highest document frequency in each mood's descriptions."""
    workspace = Workspace(spark, folder)
    return sentiment.top_sentiment_words(
        workspace.scored, workspace.landing.sentiment_lexicon()
    )


def tag_moods(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each movie's mood from the sentiment of its user tags."""
    workspace = Workspace(spark, folder)
    return sentiment.tag_moods(workspace.ml_tags, workspace.lexicon)


def approx_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate sentiment quantiles per genre, for evaluating the mood thresholds."""
    return sentiment.sentiment_quantiles(
        with_main_category(Workspace(spark, folder).scored)
    )
