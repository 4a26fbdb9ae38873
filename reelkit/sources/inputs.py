"""The interface that batch pipelines use to read raw data."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Inputs(Protocol):
    """Raw, untyped inputs read from files or landing tables. A missing input raises ``FileNotFoundError``."""

    def ml_ratings(self) -> DataFrame:
        """Return ``(user_id, movie_id, rating, epoch_s)`` as strings."""

    def ml_movies(self) -> DataFrame:
        """Return ``(movie_id, title, genres)`` as strings."""

    def ml_tags(self) -> DataFrame:
        """Return ``(user_id, movie_id, tag, epoch_s)`` as strings."""

    def nf_title_fields(self) -> DataFrame:
        """Return ``(nf_movie_id, nf_release_year, nf_title_raw)`` as strings from the CSV title list."""

    def nf_title_lines(self) -> DataFrame:
        """Return the decoded lines of the plain-text title list as ``raw_line``."""

    def nf_rating_lines(self) -> DataFrame:
        """Return ``(file_name, chunk, position, raw_line)``. A chunk is a contiguous file range that fits one task."""

    def has_title_metadata(self) -> bool:
        """Return whether the optional metadata export exists."""

    def title_metadata(self) -> DataFrame:
        """Return ``(item_id, title_type, title, description, listed_in, release_year)``."""

    def sentiment_lexicon(self) -> DataFrame:
        """Return ``(token, valence, modifier_kind)``, with one row per lowercase token."""
