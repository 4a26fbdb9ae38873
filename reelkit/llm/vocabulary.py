"""Count the terms in a corpus and sum per-term values for each document, for a vocabulary of any size.

Term frequencies follow Zipf's law. The few frequent terms would be hot join keys, so tasks resolve them with a bounded
lookup table. The remaining terms are aggregated to per-document frequencies and go through a shuffle join. The
threshold between frequent and rare terms never affects the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.llm.batches import (
    to_list_array,
    to_struct_array,
    sum_by_group,
    iter_and_release_memory,
    iter_text_slices,
)
from reelkit.llm.corpus import materialize_with_row_ids, text_or_empty
from reelkit.operators.joins import join_lookup

# Tokenizes texts, returning a flat array of terms in order and each text's offsets into that array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MAX_FREQUENT_TERMS = 250_000
MAX_FREQUENT_TERM_BYTES = 64
SPLIT_BATCH_BYTES = 4 << 20

_MAX_BUFFERED_COUNTS = 1_000_000
_RANKED_BYTES = 16 << 20
_FREQUENCY_BUCKET_EXPR = "floor(8 * log2(count))"


def count_terms(docs: DataFrame, split: Splitter) -> DataFrame:
    """Return ``(term, count)`` over all texts, pre-aggregating within each task before the shuffle."""

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(counts)
            .group_by("term", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns(["term", "count"])

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in iter_and_release_memory(batches):
            for row_slice in iter_text_slices(batch["text"], SPLIT_BATCH_BYTES):
                buffer.append(
                    pa.table(
                        split(batch["text"][row_slice])[0].value_counts().flatten(),
                        ["term", "count"],
                    )
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    yield from merge_counts(buffer).to_batches()
                    buffer = []
        yield from merge_counts(buffer).to_batches() if buffer else ()

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition_terms, "term string, count bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def frequent_terms_filter(vocabulary: DataFrame, limit: int) -> Column:
    """Return a predicate on ``term`` and ``count`` that selects at most ``limit`` of the most frequent short terms."""
    is_short = F.octet_length("term") <= MAX_FREQUENT_TERM_BYTES
    bucket_counts = (
        vocabulary.filter(is_short)
        .groupBy(F.expr(_FREQUENCY_BUCKET_EXPR))
        .count()
        .collect()
    )
    min_bucket = 0
    for bucket, n_terms in sorted(bucket_counts, reverse=True):
        limit -= n_terms
        if limit < 0:
            min_bucket = bucket + 1
            break
    return (is_short & (F.expr(_FREQUENCY_BUCKET_EXPR) >= min_bucket)).eqNullSafe(True)


def collect_ranked_terms(terms: DataFrame) -> pa.Table:
    """Collect a bounded subset of a vocabulary to the driver. A term's row index in the result is its rank."""
    return (
        terms.toArrow()
        .sort_by([("count", "descending"), ("term", "ascending")])
        .combine_chunks()
    )


def ranks_in(terms: pa.Array, ranked_terms: pa.ChunkedArray) -> np.ndarray:
    """Return each term's rank. Terms missing from ``ranked_terms`` get rank ``len(ranked_terms)``."""
    return pc.index_in(terms, ranked_terms).fill_null(len(ranked_terms)).to_numpy()


def sum_over_terms(
    docs: DataFrame,
    split: Splitter,
    vocabulary: DataFrame,
    values: Mapping[str, Column],
    of_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    frequent_terms: int = MAX_FREQUENT_TERMS,
) -> DataFrame:
    """Replace the ``text`` column with the sum of each expression in ``values`` over the text's terms.

    ``values`` are evaluated against the materialized ``vocabulary``, which has ``term`` and ``count``; its other
    columns are null for out-of-vocabulary terms. If given, ``of_ranks`` takes the ranks of all terms in order and the
    text offsets, and returns one number per text, which is added as the ``of_ranks`` column.
    """
    is_frequent = frequent_terms_filter(vocabulary, frequent_terms)
    value_cols = [value.alias(name) for name, value in values.items()]
    frequent_vocab = collect_ranked_terms(
        vocabulary.filter(is_frequent).select("term", "count", *value_cols)
    )
    ranked_terms = frequent_vocab["term"]
    values_by_rank = {
        name: np.append(frequent_vocab[name].to_numpy(), 0) for name in values
    }

    def sum_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, terms, offsets, ranks in iter_and_release_memory(
            _iter_ranked_batches(batches, split, ranked_terms)
        ):
            columns = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            columns |= {"of_ranks": of_ranks(ranks, offsets)} if of_ranks else {}
            columns |= {
                name: sum_by_group(value.take(ranks), offsets)
                for name, value in values_by_rank.items()
            }
            yield pa.record_batch(
                columns
                | {
                    "rare": _term_frequencies(
                        terms, offsets, ranks == len(ranked_terms)
                    )
                }
            )

    passthrough_fields = docs.drop("text").dtypes + (
        [("of_ranks", "double")] if of_ranks else []
    )
    fields = [
        *passthrough_fields,
        *vocabulary.select(*value_cols).dtypes,
        ("rare", "array<struct<term: string, frequency: bigint>>"),
    ]
    frequent_sums = materialize_with_row_ids(
        docs.mapInArrow(
            sum_frequent_terms, ", ".join(f"{name} {dtype}" for name, dtype in fields)
        )
    )
    rare_terms = join_lookup(
        frequent_sums.select("row_no", F.inline("rare")),
        vocabulary.filter(~is_frequent),
        "term",
        "left",
    )
    rare_sums = rare_terms.groupBy("row_no").agg(
        F.struct(
            *(
                F.sum(F.col("frequency") * value).alias(name)
                for name, value in values.items()
            )
        ).alias("rest")
    )
    return frequent_sums.join(rare_sums, "row_no", "left").selectExpr(
        *(name for name, _ in passthrough_fields),
        *(f"{name} + zeroifnull(rest.{name}) AS {name}" for name in values),
    )


def _iter_ranked_batches(
    batches: Iterator[pa.RecordBatch], split: Splitter, ranked_terms: pa.ChunkedArray
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield batch slices with their terms, offsets and ranks.

    Each lookup hashes all of ``ranked_terms``, so slices are buffered to amortize that cost.
    """

    def add_ranks(slices: list[tuple]) -> Iterator[tuple]:
        terms = pa.chunked_array([terms for _, terms, _ in slices])
        ranks = np.split(
            ranks_in(terms, ranked_terms),
            np.cumsum([len(chunk) for chunk in terms.chunks]),
        )
        return (
            (*tokenized_slice, slice_ranks)
            for tokenized_slice, slice_ranks in zip(slices, ranks)
        )

    buffer, n_bytes = [], 0
    for batch in batches:
        for batch_slice in (
            batch[row_slice]
            for row_slice in iter_text_slices(batch["text"], SPLIT_BATCH_BYTES)
        ):
            buffer.append((batch_slice, *split(batch_slice["text"])))
            n_bytes += batch_slice.nbytes
            if n_bytes >= _RANKED_BYTES:
                yield from add_ranks(buffer)
                buffer, n_bytes = [], 0
    yield from add_ranks(buffer) if buffer else ()


def _term_frequencies(
    terms: pa.Array, offsets: np.ndarray, mask: np.ndarray
) -> pa.Array:
    """Return a list of ``(term, frequency)`` per text for the distinct terms selected by ``mask``."""
    term_indices = np.flatnonzero(mask)
    encoded = terms.take(term_indices).dictionary_encode()
    doc_indices = np.searchsorted(offsets, term_indices, "right") - 1
    keys, counts = np.unique(
        doc_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    entries = to_struct_array(
        term=encoded.dictionary.take(keys & 0xFFFFFFFF), frequency=counts
    )
    return to_list_array(entries, np.searchsorted(keys >> 32, np.arange(len(offsets))))
