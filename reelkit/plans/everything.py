"""End-to-end pipeline that combines the ratings and playlists flows to build the warehouse from raw exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelkit import tables
from reelkit.functions.categories import CATEGORY_RULES, DEFAULT_CATEGORY
from reelkit.functions.moods import MOODS
from reelkit.operators.frames import create_small_df
from reelkit.operators.ratings import ML, NF
from reelkit.plans.flow import Flow
from reelkit.plans.playlists import build_playlists_flow, verify_predictions
from reelkit.plans.ratings import RATINGS_FLOW
from reelkit.sources.files import FileLayout, RawFiles
from reelkit.sources.inputs import Inputs
from reelkit.sources.warehouse import Table, Warehouse

# Outputs reported by count_output_rows, each mapped to its table and optional group-by column.
_OUTPUTS = {
    "ml_ratings_etl": (tables.ML_RATINGS, None),
    "ml_movies_etl": (tables.ML_MOVIES, None),
    "ml_tags_etl": (tables.ML_TAGS, None),
    "nf_titles_ingest": (tables.NF_TITLES, None),
    "nf_ratings_ingest": (tables.NF_RATINGS, None),
    "bridge_titles": (tables.BRIDGE, None),
    "unified_ratings": (tables.UNIFIED_RATINGS, "source"),
    "catalog_from_metadata": (tables.CATALOG, None),
    "sentiment_scoring": (tables.SCORED_CATALOG, "mood"),
    "build_features": (tables.FEATURES, "main_cat"),
    "mood_clustering": (tables.CLUSTERED, "mood"),
    "mood_playlists": (tables.MOOD_PLAYLISTS, "mood"),
    "explorer_clustering": (tables.PREDICTIONS, "main_cat"),
}
_COUNT_COLUMN_BY_TABLE = dict(_OUTPUTS.values())
_GROUP_VALUES = {
    "source": (ML, NF),
    "mood": MOODS,
    "main_cat": (*CATEGORY_RULES, DEFAULT_CATEGORY),
}


class CountingWarehouse(Warehouse):
    """A warehouse that collects row counts for the reported tables on write, avoiding a second scan."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.counts: dict[Table, dict[str, int]] = {}

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table and record its per-group row counts in ``counts`` if every row is in a known group."""
        if table not in _COUNT_COLUMN_BY_TABLE:
            super().replace(table, df)
            return
        group_column = _COUNT_COLUMN_BY_TABLE[table]
        observation = Observation()
        group_counts = (
            F.count_if(F.col(group_column) == group).alias(group)
            for group in _GROUP_VALUES.get(group_column, ())
        )
        self.counts.pop(table, None)
        super().replace(
            table, df.observe(observation, F.count("*").alias("all"), *group_counts)
        )
        counts = dict(observation.get)
        total = counts.pop("all") if group_column else counts["all"]
        if sum(counts.values()) == total:
            self.counts[table] = counts


def build_full_flow(inputs: Inputs) -> Flow:
    """Combine the ratings and playlists stages into one flow so they can run concurrently."""
    playlist_stages = (
        stage
        for stage in build_playlists_flow(inputs, shared_sweep=True).stages
        if stage not in RATINGS_FLOW.stages
    )
    return Flow("everything", [*RATINGS_FLOW.stages, *playlist_stages])


def build_warehouse(
    spark: SparkSession,
    input_folders: str | Sequence[str],
    output_folder: str,
    layout: FileLayout | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run every stage on raw files, validate the stored predictions, and return the output row counts."""
    inputs = RawFiles(spark, input_folders, layout)
    warehouse = CountingWarehouse(spark, output_folder)
    build_full_flow(inputs).run(inputs, warehouse, resume)
    if (
        verify_predictions(warehouse).agg(F.sum("n_titles")).first()[0]
        != warehouse.read(tables.FEATURES).count()
    ):
        raise RuntimeError(
            "The stored predictions do not cover exactly the titles that have features"
        )
    return count_output_rows(warehouse, warehouse.counts)


def count_output_rows(
    warehouse: Warehouse, cached_counts: Mapping[Table, Mapping[str, int]] | None = None
) -> DataFrame:
    """Return ``(output_name, group_name, n_rows)`` by source, mood or main category, or as 'all' for ungrouped outputs.

    Only tables missing from ``cached_counts`` are scanned, such as those skipped by a resumed run.
    """
    cached_rows, uncounted_dfs = [], []
    for name, (table, group_column) in _OUTPUTS.items():
        if cached_counts and table in cached_counts:
            cached_rows += [
                {"output_name": name, "group_name": group, "n_rows": n}
                for group, n in cached_counts[table].items()
            ]
        else:
            label_exprs = (
                f"'{name}' AS output_name",
                f"{group_column or repr('all')} AS group_name",
            )
            uncounted_dfs.append(warehouse.read(table).selectExpr(*label_exprs))
    counts = create_small_df(
        warehouse.spark,
        cached_rows,
        "output_name string, group_name string, n_rows bigint",
    )
    if uncounted_dfs:
        counts = counts.union(
            reduce(DataFrame.union, uncounted_dfs)
            .groupBy("output_name", "group_name")
            .count()
        )
    return counts.filter("n_rows > 0")
