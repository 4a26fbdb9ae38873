"""Ratings pipeline: ingest the ML and NF sources, link their catalogs, and unify their ratings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelkit import tables
from reelkit.operators import curate, quality
from reelkit.operators.blocks import parse_block_ratings
from reelkit.operators.linkage import bridge_titles
from reelkit.operators.ratings import source_counts, unify_ratings
from reelkit.plans.flow import Flow, Stage
from reelkit.sources.files import (
    FileLayout,
    RawFiles,
    read_first_available,
    stable_splits,
)
from reelkit.sources.inputs import Inputs
from reelkit.sources.scratch import materialize, scratch_scope
from reelkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_ml_ratings(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the ML ratings to a typed table."""
    warehouse.replace(tables.ML_RATINGS, curate.curate_ratings(inputs.ml_ratings()))


def ingest_ml_movies(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the ML movies to a typed table with genres parsed into an array."""
    warehouse.replace(tables.ML_MOVIES, curate.curate_movies(inputs.ml_movies()))


def ingest_ml_tags(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the ML tags to a typed table with cleaned timestamps."""
    warehouse.replace(tables.ML_TAGS, curate.curate_tags(inputs.ml_tags()))


def read_nf_titles(inputs: Inputs) -> DataFrame:
    """Read the NF titles from CSV, falling back to the text format only if the CSV is missing."""
    return read_first_available(
        lambda: curate.curate_titles(inputs.nf_title_fields()),
        lambda: curate.parse_title_lines(inputs.nf_title_lines()),
    )


def ingest_nf_titles(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the NF titles to a typed table."""
    warehouse.replace(tables.NF_TITLES, read_nf_titles(inputs))


def read_nf_ratings(inputs: Inputs) -> DataFrame:
    """Parse the NF ratings from their block-format files."""
    return parse_block_ratings(inputs.nf_rating_lines())


def ingest_nf_ratings(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the NF ratings, each with the movie ID from its block header."""
    with stable_splits(warehouse.spark):
        warehouse.replace(tables.NF_RATINGS, read_nf_ratings(inputs))


def link_catalogs(_: Inputs, warehouse: Warehouse) -> None:
    """Write the bridge table linking the ingested NF titles and ML movies."""
    warehouse.replace(
        tables.BRIDGE,
        bridge_titles(
            warehouse.read(tables.NF_TITLES), warehouse.read(tables.ML_MOVIES)
        ),
    )


def unify(_: Inputs, warehouse: Warehouse) -> dict[str, int]:
    """Write the unified ratings and return the per-source row counts observed during the write."""
    unified = unify_ratings(
        *map(warehouse.read, (tables.ML_RATINGS, tables.NF_RATINGS, tables.BRIDGE))
    )
    counts = Observation()
    warehouse.replace(tables.UNIFIED_RATINGS, unified.observe(counts, *source_counts()))
    log.info("Unified ratings: %s", counts.get)
    return counts.get


ML_MOVIES_STAGE = Stage("ml_movies_etl", ingest_ml_movies, [tables.ML_MOVIES])

RATINGS_FLOW = Flow(
    "ratings",
    [
        Stage("ml_ratings_etl", ingest_ml_ratings, [tables.ML_RATINGS]),
        ML_MOVIES_STAGE,
        Stage("ml_tags_etl", ingest_ml_tags, [tables.ML_TAGS]),
        Stage("nf_titles_ingest", ingest_nf_titles, [tables.NF_TITLES]),
        Stage("nf_ratings_ingest", ingest_nf_ratings, [tables.NF_RATINGS]),
        Stage(
            "bridge_titles",
            link_catalogs,
            [tables.BRIDGE],
            reads=[tables.NF_TITLES, tables.ML_MOVIES],
        ),
        Stage(
            "unified_ratings",
            unify,
            [tables.UNIFIED_RATINGS],
            reads=[tables.ML_RATINGS, tables.NF_RATINGS, tables.BRIDGE],
        ),
    ],
)


def run_ratings(
    spark: SparkSession,
    input_folders: str | Sequence[str],
    output_folder: str,
    layout: FileLayout | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build the unified ratings table from raw files, and return the row counts of all output tables."""
    warehouse = Warehouse(spark, output_folder)
    RATINGS_FLOW.run(RawFiles(spark, input_folders, layout), warehouse, resume)
    return row_counts(warehouse)


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``(output_name, n_rows)`` for each stage's output table and each source in the unified ratings."""
    *upstream_stages, _ = RATINGS_FLOW.stages
    stage_counts = [
        warehouse.read(stage.writes[0]).agg(
            F.lit(stage.name).alias("output_name"), F.count("*").alias("n_rows")
        )
        for stage in upstream_stages
    ]
    unified_counts = warehouse.read(tables.UNIFIED_RATINGS).agg(*source_counts())
    unpivot_expr = "stack(3, 'unified_ratings', total_rows, 'unified_ml', ml_rows, 'unified_nf', nf_rows)"
    return reduce(
        DataFrame.union, [*stage_counts, unified_counts.selectExpr(unpivot_expr)]
    )


def quarantine_ratings(
    raw_ml_ratings: DataFrame, nf_lines: DataFrame, warehouse: Warehouse
) -> None:
    """Validate both sources once, and write accepted and rejected ratings to separate tables."""
    with scratch_scope(warehouse.spark):
        validated = materialize(quality.validate_ratings(raw_ml_ratings, nf_lines))
        warehouse.replace_all(
            {
                tables.ACCEPTED_RATINGS: quality.filter_accepted(validated),
                tables.QUARANTINE: quality.filter_rejected(validated),
            }
        )
