"""Compute connected components and use them to assign shared ids to linked titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.joins import join_lookup
from reelkit.operators.linkage import (
    catalog_entries,
    ml_entries,
    nf_entries,
    spanning_links,
)
from reelkit.sources.scratch import materialize, materialize_all


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for undirected edges ``(a, b)``, where the root is the component's smallest node.

    Root nodes have no row of their own. Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) converge in a logarithmic number of iterations, even on a long chain.
    """
    links = materialize(_orient_edges(edges, "a", "b"))
    while not _has_converged(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def group_linked_titles(
    nf_titles: DataFrame, ml_movies: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return ``(source, title_id, group_id, group_size)`` for every linked entry in the three catalogs.

    Every pair includes an ML movie, so the graph only needs edges between ML movies linked to the same entry.
    """
    nf_df, ml_df, catalog_df = materialize_all(
        nf_entries(nf_titles).drop("nf_title"),
        ml_entries(ml_movies).drop("title"),
        catalog_entries(catalog).drop("nf_title"),
    )

    def link_to_ml(source: str, entries: DataFrame, key: str) -> DataFrame:
        return spanning_links(entries, ml_df, key).selectExpr(
            f"'{source}' AS source", f"{key} AS title_id", "movie_id"
        )

    pairs = materialize(
        link_to_ml("nf", nf_df, "nf_movie_id").union(
            link_to_ml("catalog", catalog_df, "item_id")
        )
    )
    title_nodes = pairs.groupBy("title_id", "source").agg(
        F.min("movie_id").alias("node")
    )
    edges = join_lookup(pairs, title_nodes, ["title_id", "source"]).selectExpr(
        "movie_id AS a", "node AS b"
    )
    ml_nodes = pairs.selectExpr(
        "'ml' AS source", "movie_id AS title_id", "movie_id AS node"
    ).distinct()
    members = materialize(
        join_lookup(
            title_nodes.unionByName(ml_nodes),
            connected_components(edges),
            "node",
            "left",
        ).selectExpr("source", "title_id", "coalesce(root, node) AS group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(members, group_sizes, "group_id").select(
        *members.columns, "group_size"
    )


def _orient_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Direct each edge from its larger ``node`` to its smaller ``root``, dropping self-loops and duplicates."""
    return (
        edges.filter(f"{a} <> {b}")
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    relinked = join_lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return relinked.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    relinked = join_lookup(edges, _min_neighbours(edges), "node").selectExpr(
        "if(root = lowest, node, root) AS member", "lowest"
    )
    return _orient_edges(relinked, "member", "lowest")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
