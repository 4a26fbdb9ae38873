"""Queries for ML and NF audience ratings by mood, and for personalised playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.operators import audience
from reelkit.operators.also_liked import find_similar_movies
from reelkit.operators.backtest import backtest_playlists
from reelkit.operators.playlists import top_by_mood
from reelkit.queries.workspace import Workspace
from reelkit.sources.scratch import materialize


def rated_mood_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 movies per mood, ranked by audience rating instead of sentiment."""
    views = Workspace(spark, folder).views("titles", "ml_movies", "latest_ratings")
    return audience.top_rated_by_mood(audience.score_rated_titles(*views))


def mood_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ratings by month, source and mood."""
    return audience.rating_trend(Workspace(spark, folder).mood_ratings)


def user_mood_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each user's ratings by mood and identify their favourite mood."""
    return audience.build_user_profiles(Workspace(spark, folder).mood_ratings)


def personal_mood_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """For each user, recommend ten movies they have not rated from their favourite mood's playlist."""
    workspace = Workspace(spark, folder)
    workspace.score_once()
    playlists = materialize(top_by_mood(workspace.scored))
    links = audience.build_playlist_links(
        playlists, workspace.scored, workspace.ml_movies
    )
    return audience.build_personal_playlists(
        materialize(workspace.mood_ratings.drop("event_ts", "n_rows")), playlists, links
    )


def also_liked_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's ten most similar movies, based on co-occurring user likes across both sources."""
    return find_similar_movies(Workspace(spark, folder).latest_ratings)


def playlist_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest pre-2018 playlists ranked by sentiment, rating or popularity against movies each user later liked."""
    workspace = Workspace(spark, folder)
    workspace.score_once()
    workspace.match_once()
    ratings, movie_moods = workspace.views("latest_ratings", "movie_moods")
    return backtest_playlists(
        ratings.drop("n_rows"),
        workspace.scored,
        workspace.ml_movies,
        movie_moods,
        matched=workspace.matched,
    )


def approx_audience_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct user counts for each mood, per year and overall."""
    workspace = Workspace(spark, folder)
    nf_ratings, movie_moods = workspace.views("nf_ratings", "movie_moods")
    mood_lookups = audience.propagate_moods(
        workspace.nf_titles, workspace.ml_movies, movie_moods
    )
    return audience.estimate_audience_sizes(
        workspace.ml_ratings, nf_ratings, *mood_lookups
    )
