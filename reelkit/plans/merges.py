"""Incremental updates to warehouse tables. Each job writes only changed rows and is idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit import schemas, tables
from reelkit.operators import linkage, ratings
from reelkit.operators.catalog import catalog_from_metadata, filter_dated_titles
from reelkit.operators.frames import materialize_if_needed
from reelkit.operators.joins import join_lookup
from reelkit.operators.lexicon import Lexicon
from reelkit.operators.ordering import top_per_group
from reelkit.operators.playlists import (
    MOOD_PLAYLIST_LENGTH,
    playlist_order,
    top_by_mood,
)
from reelkit.operators.sentiment import score_catalog
from reelkit.sources.scratch import materialize, scratch_scope
from reelkit.sources.warehouse import DELETED, Table, Warehouse


def merge_ratings(delivery: DataFrame, warehouse: Warehouse) -> None:
    """Upsert curated ML ratings into the table of current ratings per user and movie.

    Late-arriving or duplicate rows never overwrite newer ones, so batches can arrive in any order.
    """
    table = tables.CURRENT_RATINGS
    latest = ratings.keep_latest(
        ratings.filter_complete_events(ratings.ml_events(delivery)), table.keys
    )
    with scratch_scope(warehouse.spark):
        warehouse.merge(
            table, _filter_upserts(latest, ["event_ts", "rating"], table, warehouse)
        )


def merge_monthly_ratings(delivery: DataFrame, warehouse: Warehouse) -> None:
    """Insert new curated ML ratings and recompute the aggregates for each affected movie and month."""
    table = tables.DISTINCT_RATINGS
    movie_month_keys = list(tables.MONTHLY_RATINGS.keys)
    with scratch_scope(warehouse.spark):
        incoming = materialize(ratings.distinct_ratings(delivery))
        if warehouse.version(table) is None:
            existing_ratings, new_ratings = incoming.limit(0), incoming
        else:
            stored = warehouse.read(
                table, buckets=warehouse.buckets_of(table, incoming)
            )
            existing_ratings = materialize(
                join_lookup(stored, incoming, movie_month_keys, "left_semi")
            )
            new_ratings = materialize(
                incoming.join(existing_ratings, list(table.keys), "left_anti")
            )
        warehouse.merge(table, new_ratings)
        warehouse.merge(
            tables.MONTHLY_RATINGS,
            ratings.monthly_ratings(existing_ratings.unionByName(new_ratings)),
        )


def refresh_bridge(
    nf_titles: DataFrame,
    ml_movies: DataFrame,
    new_movies: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Incrementally update the stored bridge for ``new_movies``, which must already be included in ``ml_movies``.

    Only NF movies that share a title with a new movie are relinked. If one gains a strict match,
    its fallback links are deleted.
    """
    with scratch_scope(warehouse.spark):
        new_titles = linkage.ml_entries(new_movies).select("title_key")
        matching_entries = join_lookup(
            linkage.nf_entries(nf_titles), new_titles, "title_key", "left_semi"
        )
        affected_ids = materialize_if_needed(matching_entries.select("nf_movie_id"))
        new_links = linkage.bridge_titles(
            join_lookup(nf_titles, affected_ids, "nf_movie_id", "left_semi"), ml_movies
        )
        old_links = join_lookup(
            warehouse.read(tables.BRIDGE), affected_ids, "nf_movie_id", "left_semi"
        )
        warehouse.merge(
            tables.BRIDGE, _compute_changes(new_links, old_links, tables.BRIDGE)
        )


def merge_revisions(
    revisions: DataFrame, lexicon: Lexicon, warehouse: Warehouse
) -> None:
    """Apply newer revisions to the stored scored catalog by inserting, rescoring or deleting titles.

    The latest revision per title is applied, with ties broken by the greatest field values. Applied revisions
    are recorded, including deletes, so a late-arriving older revision cannot revert them.
    """
    order_columns = ["revised_at", *schemas.TITLE_FIELDS]
    latest = (
        revisions.groupBy("item_id")
        .agg(F.max(F.struct(*order_columns)).alias("best"))
        .select("item_id", "best.*")
    )
    with scratch_scope(warehouse.spark):
        upserts = materialize(
            _filter_upserts(latest, order_columns, tables.APPLIED_REVISIONS, warehouse)
        )
        rescored = score_catalog(catalog_from_metadata(upserts), lexicon)
        changes = (
            upserts.select("item_id")
            .join(rescored, "item_id", "left")
            .withColumn(DELETED, F.isnull("nf_title"))
        )
        # Merge the catalog first so a retry selects the same revisions if the run fails between the two merges.
        warehouse.merge(tables.SCORED_CATALOG, changes)
        warehouse.merge(tables.APPLIED_REVISIONS, upserts)


def with_applied_revisions(catalog: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply the recorded revisions to a catalog so that rescoring it does not revert them."""
    if warehouse.version(tables.APPLIED_REVISIONS) is None:
        return catalog
    revisions = warehouse.read(tables.APPLIED_REVISIONS)
    return join_lookup(catalog, revisions, "item_id", "left_anti").unionByName(
        catalog_from_metadata(revisions)
    )


def refresh_live_playlists(warehouse: Warehouse) -> None:
    """Sync the live mood playlists with the scored catalog, regardless of which job changed it.

    The top titles per catalog bucket and mood are stored, and only changed buckets are reranked.
    Playlists are published with a merge, so they remain readable during the update and after a failure.
    """
    catalog_table = tables.SCORED_CATALOG
    top_titles_table = tables.MOOD_LEADERS
    changed_buckets = warehouse.changed_buckets(
        catalog_table, since=warehouse.finished_at(top_titles_table)
    )
    if changed_buckets:
        titles = filter_dated_titles(
            warehouse.read(catalog_table, buckets=changed_buckets)
        ).withColumn("bucket", warehouse.bucket(catalog_table))
        ranked = top_per_group(
            titles,
            ["bucket", "mood"],
            playlist_order(),
            MOOD_PLAYLIST_LENGTH,
            "rank_in_mood",
        )
        _replace_where(
            top_titles_table,
            ranked.drop("nf_description"),
            F.col("bucket").isin(list(changed_buckets)),
            warehouse,
        )
    playlists = top_by_mood(
        warehouse.read(top_titles_table).drop("bucket", "rank_in_mood")
    )
    _replace_where(tables.LIVE_MOOD_PLAYLISTS, playlists, F.lit(True), warehouse)


def _replace_where(
    table: Table, new_df: DataFrame, condition: Column, warehouse: Warehouse
) -> None:
    """Replace the stored rows that match ``condition`` with ``new_df``."""
    is_new_table = warehouse.version(table) is None
    warehouse.merge(
        table,
        (
            new_df
            if is_new_table
            else _compute_changes(
                new_df, warehouse.read(table).filter(condition), table
            )
        ),
    )


def _compute_changes(new_df: DataFrame, old_df: DataFrame, table: Table) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_df`` into ``new_df``."""
    keys = list(table.keys)
    values = F.struct(*(name for name in new_df.columns if name not in table.keys))
    joined = new_df.select(*keys, values.alias("new")).join(
        old_df.select(*keys, values.alias("old")), keys, "full"
    )
    return joined.filter("NOT new <=> old").select(
        *keys, "new.*", F.isnull("new").alias(DELETED)
    )


def _filter_upserts(
    candidates: DataFrame, order_columns: list[str], table: Table, warehouse: Warehouse
) -> DataFrame:
    """Keep candidates that have a new key or compare greater than the stored row on ``order_columns``."""
    if warehouse.version(table) is None:
        return candidates
    # An inner join lets Spark broadcast a small batch, so the affected buckets are scanned without a shuffle.
    candidates = materialize(candidates)
    keys = list(table.keys)
    bucket_rows = warehouse.read(table, buckets=warehouse.buckets_of(table, candidates))
    stored = bucket_rows.select(*keys, F.struct(*order_columns).alias("stored"))
    stale_candidates = stored.join(candidates, keys).filter(
        F.col("stored") >= F.struct(*order_columns)
    )
    return candidates.join(stale_candidates.select(*keys), keys, "left_anti")
