"""Data quality checks for the raw exports and their ingestion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelkit import tables
from reelkit.operators import blocks, catalog, curate, quality
from reelkit.plans.ratings import quarantine_ratings
from reelkit.queries.workspace import Workspace


def ingest_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each numeric field that are missing or silently coerced to null during ingestion."""
    landing = Workspace(spark, folder).landing
    profiles = [
        quality.profile_fields(
            landing.ml_ratings(), "ml_ratings", curate.RATING_PARSERS
        ),
        quality.profile_fields(landing.ml_movies(), "ml_movies", curate.MOVIE_PARSERS),
        quality.profile_fields(landing.ml_tags(), "ml_tags", curate.TAG_PARSERS),
        quality.profile_fields(
            landing.title_metadata(), "title_metadata", catalog.METADATA_PARSERS
        ),
    ]
    return reduce(DataFrame.unionByName, profiles)


def nf_block_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit all NF rating blocks for orphaned lines and blocks that are empty, duplicated or not in the title list."""
    workspace = Workspace(spark, folder)
    return blocks.audit_blocks(workspace.landing.nf_rating_lines(), workspace.nf_titles)


def ratings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid ratings separately, and return the invalid ones with their raw text and rejection reason."""
    workspace = Workspace(spark, folder)
    quarantine_ratings(
        workspace.landing.ml_ratings(),
        workspace.landing.nf_rating_lines(),
        workspace.warehouse,
    )
    return workspace.warehouse.read(tables.QUARANTINE)
