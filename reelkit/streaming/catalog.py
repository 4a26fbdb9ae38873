"""Streaming queries for incoming movies and title revisions. Each restarts without data loss or duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelkit import schemas, tables
from reelkit.operators.centres import ClusterCentres
from reelkit.operators.curate import curate_movies
from reelkit.operators.lexicon import Lexicon
from reelkit.plans.merges import merge_revisions, refresh_live_playlists
from reelkit.plans.models import encode_movies, load_feature_model
from reelkit.sources import headed_csv
from reelkit.sources.warehouse import Warehouse
from reelkit.streaming.runner import Inbox, start_append_stream, start_foreach_batch


def maintain_mood_playlists(
    source: Inbox, lexicon: Lexicon, warehouse: Warehouse
) -> StreamingQuery:
    """Merge incoming revisions into the scored catalog and refresh the live mood playlists after each micro-batch."""

    def process_batch(revisions_df: DataFrame, _: int) -> None:
        merge_revisions(revisions_df, lexicon, warehouse)
        refresh_live_playlists(warehouse)

    refresh_live_playlists(warehouse)
    stream_df = source.parquet(warehouse.spark, schemas.TITLE_REVISIONS)
    return start_foreach_batch(
        tables.LIVE_MOOD_PLAYLISTS, stream_df, source, warehouse, process_batch
    )


def append_predictions(
    source: Inbox,
    lexicon: Lexicon,
    centres_df: DataFrame,
    warehouse: Warehouse,
    multi_line: bool = True,
) -> StreamingQuery:
    """Predict a mood and cluster for incoming ML movies, using the saved feature model and the given centres."""
    model = load_feature_model(warehouse)
    centres = ClusterCentres.from_frame(centres_df, len(model.slots))

    def predict(movies_df: DataFrame) -> DataFrame:
        predictions_df = centres.assign(encode_movies(movies_df, lexicon, model))
        return predictions_df.select(
            "item_id",
            "nf_title",
            "release_year",
            "compound",
            "mood",
            "main_cat",
            "cluster",
        )

    stream_df = curate_movies(
        source.csv(warehouse.spark, headed_csv.ML_MOVIES, multi_line)
    )
    return start_append_stream(
        tables.LIVE_PREDICTIONS, stream_df, source, warehouse, predict
    )
