"""Query execution context: views over the landing tables and a scratch warehouse for output tables."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from reelkit.operators import audience, catalog, curate, linkage, ratings
from reelkit.operators.features import FeatureModel
from reelkit.operators.lexicon import Lexicon
from reelkit.operators.sentiment import score_catalog
from reelkit.operators.twins import CompactBridge
from reelkit.plans.playlists import build_playlists_flow
from reelkit.plans.ratings import RATINGS_FLOW, read_nf_ratings, read_nf_titles
from reelkit.session import run_in_parallel
from reelkit.sources.inputs import Inputs
from reelkit.sources.landing import LandingTables
from reelkit.sources.scratch import materialize, scratch_path
from reelkit.sources.warehouse import Table, Warehouse


class Workspace:
    """Lazily built views over one folder of landing tables. No state is shared between workspaces."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.landing = LandingTables(spark, folder)
        self.warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
        self.matched: audience.CatalogMatch | None = None

    def build(self, table: Table, inputs: Inputs | None = None) -> DataFrame:
        """Build a table and its upstream dependencies, then read it back. ``inputs`` defaults to the landing tables."""
        inputs = inputs or self.landing
        flow = RATINGS_FLOW.leading_to(table)
        if not flow.stages:
            flow = build_playlists_flow(inputs).leading_to(table)
        flow.run(inputs, self.warehouse)
        return self.warehouse.read(table)

    def score_once(self) -> None:
        """Materialize the sentiment scores so that downstream views do not each rescore every description."""
        self.scored = materialize(self.scored.drop("nf_description"))

    def match_once(self) -> None:
        """Precompute the catalog-to-ML matches for queries that reuse them outside ``movie_moods``."""
        self.matched = audience.match_catalog(self.scored, self.ml_movies)

    def views(self, *names: str) -> list[DataFrame]:
        """Build the named views in parallel, since some evaluate their inputs eagerly."""
        return run_in_parallel(
            self.spark, (partial(getattr, self, name) for name in names)
        )

    @cached_property
    def ml_ratings(self) -> DataFrame:
        """The typed ML ratings."""
        return curate.curate_ratings(self.landing.ml_ratings())

    @cached_property
    def ml_movies(self) -> DataFrame:
        """The typed ML movies."""
        return curate.curate_movies(self.landing.ml_movies())

    @cached_property
    def ml_tags(self) -> DataFrame:
        """The typed ML tags."""
        return curate.curate_tags(self.landing.ml_tags())

    @cached_property
    def nf_titles(self) -> DataFrame:
        """The typed NF titles."""
        return read_nf_titles(self.landing)

    @cached_property
    def nf_ratings(self) -> DataFrame:
        """The typed NF ratings with their movie IDs."""
        return read_nf_ratings(self.landing)

    @cached_property
    def bridge(self) -> DataFrame:
        """The bridge table linking NF and ML movies."""
        return linkage.bridge_titles(self.nf_titles, self.ml_movies)

    @cached_property
    def twin_bridge(self) -> CompactBridge:
        """A compact representation of the bridge, for queries that only count pairs or select best matches."""
        return CompactBridge.of(self.nf_titles, self.ml_movies)

    @cached_property
    def pairs(self) -> DataFrame:
        """The materialized NF and ML movie ID pairs from the bridge."""
        return materialize(self.bridge.select(*linkage.PAIR_KEYS))

    @cached_property
    def latest_ratings(self) -> DataFrame:
        """Each user's latest rating of each movie in the bridge."""
        return ratings.latest_ratings(
            self.ml_ratings, *self.views("nf_ratings", "pairs")
        )

    @cached_property
    def opinions(self) -> DataFrame:
        """The latest user-movie ratings, materialized for iterative model training."""
        return materialize(
            self.latest_ratings.select("source", "user_id", "movie_id", "rating")
        )

    @cached_property
    def lexicon(self) -> Lexicon:
        """The lexicon used for sentiment scoring."""
        return Lexicon(self.landing.sentiment_lexicon())

    @cached_property
    def catalog(self) -> DataFrame:
        """The movie catalog built from the metadata export."""
        return catalog.catalog_from_metadata(self.landing.title_metadata())

    @cached_property
    def scored(self) -> DataFrame:
        """The catalog with sentiment scores and moods."""
        return score_catalog(self.catalog, self.lexicon)

    @cached_property
    def titles(self) -> DataFrame:
        """The titles that have a release year, with sentiment score, mood and main category."""
        return catalog.with_main_category(catalog.filter_dated_titles(self.scored))

    @cached_property
    def catalog_links(self) -> DataFrame:
        """The links between the catalog and ML movies."""
        return linkage.catalog_links(self.catalog, self.ml_movies)

    @cached_property
    def movie_moods(self) -> DataFrame:
        """The materialized mood set of each linked ML movie."""
        return materialize(
            audience.movie_moods(self.scored, self.ml_movies, self.matched)
        )

    @cached_property
    def mood_pairs(self) -> DataFrame:
        """The bridge pairs joined to their mood sets, excluding movies without a mood."""
        return audience.join_bridge_to_moods(*self.views("pairs", "movie_moods"))

    @cached_property
    def mood_ratings(self) -> DataFrame:
        """The latest ratings joined to their mood sets, excluding movies without a mood."""
        return ratings.latest_ratings(
            self.ml_ratings, *self.views("nf_ratings", "mood_pairs")
        )

    def fit_features(self) -> tuple[DataFrame, FeatureModel]:
        """Return the titles with feature vectors, and the fitted feature model. Descriptions are scored only once."""
        titles = materialize(self.titles.drop("nf_description"))
        model = FeatureModel.fit(titles)
        return model.transform(titles), model
