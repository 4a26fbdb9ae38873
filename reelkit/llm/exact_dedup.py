"""Exact deduplication against a persistent index of text digests, using only built-in Spark operations.

The index is a Parquet table, bucketed and sorted by digest. Each batch is reduced to its distinct digests. A
sort-merge anti-join finds the new ones without shuffling the index, and these are then appended.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.expressions import string_literal
from reelkit.llm.corpus import (
    doc_id,
    first_row,
    filter_kept_rows,
    materialize_with_row_ids,
    text_hash,
    text_or_empty,
)
from reelkit.operators.joins import join_lookup
from reelkit.session import shuffle_partitions
from reelkit.sources import filesystem
from reelkit.sources.scratch import materialize

# Matches runs of ASCII whitespace, skipping single spaces because replacing them would be a no-op.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r ](?:[\t-\r ]+|(?<! ))"


class DigestIndex:
    """An index with one ``(digest, keep_id)`` entry per distinct text seen, persisted in a folder across sessions.

    An existing index keeps its bucket count. A new one uses ``buckets``, by default one per shuffle partition.
    Concurrent writers are not supported. Every batch adds a file to each bucket; to compact or resize an index,
    ``add`` its entries to a new one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        existing = list(filesystem.modification_times(spark, f"{folder}/buckets-*"))
        self.spark = spark
        self.buckets = (
            int(existing[0].rpartition("-")[2])
            if existing
            else buckets or shuffle_partitions(spark)
        )
        file_system, path = filesystem.resolve_path(
            spark, f"{folder}/buckets-{self.buckets}"
        )
        file_system.mkdirs(path)
        self.location = file_system.makeQualified(path).toString()

    def read(self) -> DataFrame:
        """Read the index entries, preserving their bucketing by digest."""
        with self._table() as table:
            return self.spark.table(table)

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the entries whose digest is not in the index."""
        return self._join(entries, "left_anti")

    def look_up(self, digests: DataFrame) -> DataFrame:
        """Add ``keep_id`` to the rows whose digest is in the index, and drop unmatched rows."""
        return self._join(digests, "inner")

    def add(self, entries: DataFrame) -> None:
        """Append the entries not yet indexed, as one sorted file per bucket. Input digests must be distinct."""
        with self._table() as table:
            self.unseen(entries.select("digest", "keep_id")).write.insertInto(table)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest", how
        )

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the index as an external table.

        Spark only reads bucketing metadata from its catalog. Dropping an external table leaves its files intact.
        """
        name = f"digest_index_{uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {string_literal(self.location)}"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes, after collapsing each run of ASCII whitespace to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index, and return ``(doc_id, keep_id, group_size, kept, text_sha256, text_hash)`` per row.

    Among duplicates, the document already in the index is kept, or else the row with the smallest id. ``group_size``
    counts the matching texts within this batch. The operation is idempotent: reprocessing a batch adds nothing and
    returns the same decisions, so a failed job can be rerun.

    Texts are compared in full regardless of length, and null is treated as empty. Null ids sort last, and only one
    copy of a duplicated row is kept. Other columns are ignored, and an empty batch returns no rows.
    """
    digests_df = materialize_with_row_ids(
        docs.select(doc_id(), text_digest(text_or_empty()).alias("digest"), text_hash())
    )
    groups_df = materialize(
        digests_df.groupBy("digest").agg(
            F.min("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
            first_row().alias("first_row"),
        )
    )
    index.add(groups_df)
    return join_lookup(
        digests_df, index.look_up(groups_df.drop("keep_id")), "digest"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "row_no = first_row AND doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index, and return the rows that ``deduplicate`` keeps, with all their columns."""
    return filter_kept_rows(docs, deduplicate(docs, index))
