"""Streaming jobs over incoming rating files. Each resumes after a restart without losing or duplicating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelkit import tables
from reelkit.operators import ratings
from reelkit.operators.blocks import parse_block_ratings
from reelkit.operators.curate import curate_ratings
from reelkit.operators.frames import (
    drop_null_rows,
    is_broadcastable,
    materialize_if_needed,
)
from reelkit.operators.joins import join_lookup
from reelkit.operators.linkage import PAIR_KEYS
from reelkit.plans.merges import merge_monthly_ratings
from reelkit.sources import headed_csv
from reelkit.sources.files import with_scan_position
from reelkit.sources.scratch import materialize
from reelkit.sources.warehouse import Warehouse
from reelkit.streaming.runner import Inbox, start_append_stream, start_foreach_batch


def append_unified_ratings(
    source: Inbox, bridge: DataFrame, warehouse: Warehouse, multi_line: bool = False
) -> StreamingQuery:
    """Append incoming ML ratings to the live unified table. The stream is stateless, so late rows are never dropped.

    Each micro-batch uses a batch join: a large bridge is filtered to the batch's movies, and only hot keys are salted.
    """
    crosswalk = materialize_if_needed(bridge.select(*PAIR_KEYS))

    def join_crosswalk(events: DataFrame) -> DataFrame:
        if is_broadcastable(crosswalk):
            return ratings.attach_crosswalk(events, crosswalk, "movie_id")
        events = materialize(events)
        return ratings.attach_crosswalk(
            events, join_lookup(crosswalk, events, "movie_id", "left_semi"), "movie_id"
        )

    stream_df = curate_ratings(
        source.csv(warehouse.spark, headed_csv.ML_RATINGS, multi_line)
    )
    return start_append_stream(
        tables.LIVE_UNIFIED_RATINGS,
        ratings.ml_events(stream_df),
        source,
        warehouse,
        join_crosswalk,
    )


def maintain_monthly_ratings(
    source: Inbox, warehouse: Warehouse, multi_line: bool = False
) -> StreamingQuery:
    """Incrementally update the rating count and mean per movie and month.

    Rows can arrive or be redelivered years late, so any watermark would give wrong counts. The stream is
    stateless: each micro-batch is merged into the stored months that it affects.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_monthly_ratings(batch_df, warehouse)

    stream_df = curate_ratings(
        source.csv(warehouse.spark, headed_csv.ML_RATINGS, multi_line)
    )
    return start_foreach_batch(
        tables.MONTHLY_RATINGS, stream_df, source, warehouse, process_batch
    )


def maintain_nf_totals(source: Inbox, warehouse: Warehouse) -> StreamingQuery:
    """Add the ratings from incoming NF block files to the running totals per movie."""

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        add_to_totals(
            parse_block_ratings(with_scan_position(lines)), batch_id, warehouse
        )

    return start_foreach_batch(
        tables.NF_RATING_TOTALS,
        source.lines(warehouse.spark),
        source,
        warehouse,
        process_batch,
    )


def add_to_totals(nf_ratings: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Upsert one micro-batch into the totals. Each row stores its last batch ID, which makes replays idempotent."""
    table = tables.NF_RATING_TOTALS
    totals = (
        drop_null_rows(nf_ratings, ["nf_movie_id", "rating"])
        .groupBy("nf_movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("stars"),
            F.max("rated_on").alias("last_rated_on"),
        )
    )
    if warehouse.version(table) is not None:
        existing_totals = warehouse.read(table).select(
            "nf_movie_id", F.struct("*").alias("old")
        )
        totals = (
            totals.join(existing_totals, "nf_movie_id", "left")
            .filter(~F.col("old.batch_id").eqNullSafe(batch_id))
            .selectExpr(
                "nf_movie_id",
                "n_ratings + zeroifnull(old.n_ratings) AS n_ratings",
                "stars + zeroifnull(old.stars) AS stars",
                "greatest(last_rated_on, old.last_rated_on) AS last_rated_on",
            )
        )
    derived_columns = {
        "avg_rating": F.col("stars") / F.col("n_ratings"),
        "batch_id": F.lit(batch_id).cast("bigint"),
    }
    warehouse.merge(table, totals.withColumns(derived_columns))
