"""Shared helpers for corpus operators: text columns, row identity, and applying keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.operators.frames import unique_column_name
from reelkit.operators.joins import Salting, join_lookup
from reelkit.sources.scratch import materialize


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_utf8(column_name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD, since Parquet readers do not validate it."""
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(sanitize_utf8("text"), F.lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct expression into top-level columns of ``docs``, replacing columns of the same name."""
    temp_col = unique_column_name(docs, "results")
    nested_df = docs.withColumn(temp_col, struct_col)
    return (
        nested_df.drop(*nested_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and materialise the result, so that the ids are stable across task retries."""
    return materialize(df.withColumn("row_no", F.monotonically_increasing_id()))


def with_shuffle_key(df: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, a seeded hash of ``doc_id`` and ``text_hash`` for shuffling or sharding materialised rows.

    The key is independent of partitioning, except for heavily duplicated rows, which are salted to avoid skew.
    """
    keyed_df = df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
    salting = Salting.measure(keyed_df, ["draw"])
    if not salting.hot:
        return keyed_df
    salted_key = F.when(
        F.col(salting.column) > 0, F.xxhash64(*salting.join_keys)
    ).otherwise(F.col("draw"))
    return salting.scatter(keyed_df).withColumn("draw", salted_key).drop(salting.column)


def first_row() -> Column:
    """Aggregate to the ``row_no`` of a row with the smallest id. Null ids sort last, and ties are arbitrary."""
    return F.coalesce(F.min_by("row_no", "doc_id"), F.min("row_no"))


def join_to_documents(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the corpus to ``lookup_df`` on ``doc_id`` and ``text_hash``. The id comparison is null-safe."""
    key = unique_column_name(docs, "row_key")
    keyed_df = lookup_df.withColumn(key, _row_key(F.col("text_hash"))).drop(
        "doc_id", "text_hash"
    )
    return join_lookup(
        docs.drop(*keyed_df.columns).withColumn(key, _row_key(text_hash())),
        keyed_df,
        key,
        how,
    ).drop(key)


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``decisions``, which holds ``(doc_id, text_hash, kept)`` for each row.

    Rows with the same id and text are indistinguishable, so if their decisions conflict, one copy is kept.
    """
    dropped_keys = materialize(
        decisions.groupBy("doc_id", "text_hash")
        .agg(F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays"))
        .filter("NOT all_stay")
    )
    unaffected_df = join_to_documents(
        docs, dropped_keys.select("doc_id", "text_hash"), "left_anti"
    )
    duplicate_keys = dropped_keys.filter("one_stays").select("doc_id", "text_hash")
    if duplicate_keys.isEmpty():
        return unaffected_df
    key = unique_column_name(docs, "row_key")
    duplicates_df = join_to_documents(docs, duplicate_keys, "left_semi").withColumn(
        key, _row_key(text_hash())
    )
    return unaffected_df.union(duplicates_df.dropDuplicates([key]).drop(key))


def _row_key(hashed_text: Column) -> Column:
    return F.concat_ws(":", F.hex(doc_id()), F.hex(hashed_text))
