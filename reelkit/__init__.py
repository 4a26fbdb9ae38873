"""Spark jobs for movie catalogs and ratings: ingestion, record linkage, mood scoring, clustering and playlists."""

__version__ = "0.2.0"
