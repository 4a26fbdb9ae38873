"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark operations.

Each source's documents are shuffled, concatenated, repeated if needed, and split into blocks with a fixed word
count. A golden-ratio sequence, mapped through the cumulative weights, assigns each slot of the mix to a source, and a
source's n-th slot holds its n-th block. Any contiguous range of the mix is therefore close to the target proportions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.corpus import (
    doc_id,
    join_to_documents,
    materialize_with_row_ids,
    text_hash,
    sanitize_utf8,
    text_or_empty,
    with_shuffle_key,
)
from reelkit.operators.frames import create_small_df, unique_column_name
from reelkit.operators.joins import join_lookup
from reelkit.operators.ordering import number_rows
from reelkit.session import shuffle_partitions
from reelkit.sources.scratch import materialize

Weights = Mapping[str | None, float] | DataFrame | Column

BLOCK_WORDS = 2_048

_CHUNKS_PER_PARTITION = 4
_SOURCES_PER_CHUNK = 65_536
_POINT_CELLS = 4_096
_STEP_CANDIDATES = 64


@dataclass(frozen=True)
class CorpusMix:
    """A corpus mix, backed by materialized DataFrames.

    ``rows`` is ``(row_no, doc_id, text_hash, source, size, source_size, target)`` per input row, with sizes in words.
    ``spans`` is ``(slot, offset, row_no, epoch, first_word, n_words)``: it places a range of a row's words at word
    ``offset`` of the block at position ``slot``, in the given ``epoch`` of its source. All indices are zero-based.
    """

    rows: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``rows`` with ``taken``, the number of words sampled from each row across all epochs."""
        sampled_words = self.spans.groupBy("row_no").agg(
            F.sum("n_words").alias("taken")
        )
        return self.rows.join(sampled_words, "row_no", "left").fillna(0, "taken")

    def documents(self, docs: DataFrame, with_schedule: bool = True) -> DataFrame:
        """Return the sampled rows of ``docs``, once per epoch, by default with their ``epoch`` and first ``slot``.

        A document that crosses its source's quota is included if at least half of it is sampled. Rows with the same
        id and text are treated as interchangeable.
        """
        doc_epochs = self.spans.groupBy("row_no", "epoch").agg(
            F.min("slot").alias("slot"), F.sum("n_words").alias("taken")
        )
        doc_epochs = doc_epochs.join(self.rows, "row_no").filter("2 * taken >= size")
        if (
            not self.rows.groupBy("doc_id", "text_hash")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            hash_col = unique_column_name(docs, "text_hash")
            docs = (
                docs.withColumn(hash_col, text_hash())
                .dropDuplicates(["doc_id", hash_col])
                .drop(hash_col)
            )
        schedule_cols = ["epoch", "slot"] if with_schedule else []
        return join_to_documents(
            docs, doc_epochs.select("doc_id", "text_hash", *schedule_cols)
        )


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\t-\r ]+")).cast("bigint")


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("source_no") % len(weights)).cast("int"),
    )


def with_target_sizes(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a materialized DataFrame that has each source's ``source_size`` and ``weight``.

    A budget of ``scale`` times the total size is allocated by weight. Each source is capped at ``max_epochs`` times its
    size, and the excess is redistributed until no source exceeds its cap. Each iteration collects only three totals.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    total_size, uncapped_weight, min_weight = sources.agg(
        *map(F.zeroifnull, (F.sum(size), F.sum(weight), F.min(weight)))
    ).first()
    if min(scale, max_epochs, min_weight) < 0:
        raise ValueError("Weights, scale and max_epochs must not be negative")
    cap = size * float(max_epochs)
    n_capped = 0
    capped_size = 0
    while True:
        remaining_budget = max(
            float(scale * total_size - max_epochs * capped_size), 0.0
        )
        allocation = F.try_divide(
            weight.cast("double") * remaining_budget, F.lit(float(uncapped_weight))
        )
        target = F.when(weight > 0, F.least(allocation, cap)).otherwise(0.0)
        is_capped, prev_n_capped = target >= cap, n_capped
        totals = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_size, uncapped_weight = sources.agg(
            *map(F.zeroifnull, totals)
        ).first()
        if n_capped <= prev_n_capped:
            return sources.withColumn("target", target)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> CorpusMix:
    """Resample a corpus by its ``source`` column into a mix of ``scale`` times its word count.

    ``weights`` is a mapping, a ``(source, weight)`` DataFrame, or an expression over ``source``, ``source_size`` and
    ``source_no`` (the index in sorted order), such as ``F.pow("source_size", 0.7)``. Any number of sources is
    supported. Each contributes its target rounded down to whole words, and no document repeats until its source is
    exhausted. The result is deterministic for a given corpus and seed, regardless of partitioning.

    Null sources and ids are treated as ordinary values, and sources without a weight are excluded. Null and empty texts
    contribute no words, long texts span multiple blocks, and duplicate rows count as separate documents, in unspecified
    order. Other columns are ignored, and an empty corpus returns an empty mix.
    """
    source = sanitize_utf8("source").alias("source")
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = materialize_with_row_ids(
        docs.select(doc_id(), text_hash(), source, size)
    ).select("*", _source_key())
    sources = doc_sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_weights(
        number_rows(sources, "source_no", [F.asc_nulls_last("source")]), weights
    )
    quotas = _plan_source_quotas(
        with_target_sizes(materialize(sources), scale, max_epochs), block_words
    )

    docs_with_quotas = join_lookup(
        with_shuffle_key(doc_sizes, seed), quotas, "source_key"
    )
    spans = _block_spans(docs_with_quotas, block_words).join(
        _schedule_blocks(quotas), ["source_no", "block"]
    )
    return CorpusMix(
        docs_with_quotas.select(
            "row_no", "doc_id", "text_hash", "source", "size", "source_size", "target"
        ),
        materialize(
            spans.select("slot", "offset", "row_no", "epoch", "first_word", "n_words")
        ),
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots`` divided by the golden ratio whose multiples cover every residue mod ``n_slots``.

    The sum of a fraction's partial quotients bounds the discrepancy of its multiples, so the smallest sum is chosen.
    """

    def sum_partial_quotients(divisor: int) -> int:
        total, dividend = 0, n_slots
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    ideal_stride = (math.isqrt(5 * n_slots**2) - n_slots) // 2
    candidates = range(
        max(ideal_stride - _STEP_CANDIDATES, 1), ideal_stride + _STEP_CANDIDATES
    )
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, n_slots) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal_stride)),
    )


def _source_key() -> Column:
    """Build a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), sanitize_utf8("source")), F.lit("")).alias(
        "source_key"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add ``weight`` as a decimal, so that sums are order-independent. Duplicate sources get their maximum weight."""
    if isinstance(weights, Mapping):
        rows = (
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        )
        weights = create_small_df(
            sources.sparkSession, rows, "source string, weight double"
        )
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.max("weight").alias("weight")
        )
        sources, weights = sources.join(source_weights, "source_key", "left"), F.col(
            "weight"
        )
    return sources.withColumn("weight", F.zeroifnull(weights).cast("decimal(38, 18)"))


def _plan_source_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Materialize each source's word ``quota`` and its range of points ``[low, high)``, with one point per block."""
    block_counts = targets.withColumn("quota", F.floor("target")).selectExpr(
        "*",
        f"(quota + {block_words - 1}) div {block_words} AS size",
        f"source_no div {_SOURCES_PER_CHUNK} AS chunk",
    )
    return materialize(
        _with_prefix_sums(block_counts, [], ["source_no"]).selectExpr(
            "source_key",
            "source_no",
            "source_size",
            "target",
            "quota",
            "before AS low",
            "before + size AS high",
        )
    )


def _schedule_blocks(quotas: DataFrame) -> DataFrame:
    """Return ``(slot, source_no, block)``. The points are a permutation, so every block gets exactly one slot.

    Points are range-joined to sources through equal-width bins. With at least one bin per source, each point is
    compared with at most about two sources on average.
    """
    n_sources, n_slots = quotas.selectExpr("count(*)", "zeroifnull(max(high))").first()
    spark = quotas.sparkSession
    bin_width = n_slots // max(n_sources, _POINT_CELLS) + 1
    points = spark.range(n_slots, numPartitions=shuffle_partitions(spark)).selectExpr(
        "id AS slot",
        f"bigint(CAST(id AS decimal(19)) * {golden_ratio_stride(n_slots)} % {max(n_slots, 1)}) AS point",
    )
    source_bins = quotas.filter("high > low").selectExpr(
        "source_no",
        "low",
        "high",
        f"explode(sequence(low div {bin_width}, (high - 1) div {bin_width})) AS cell",
    )
    slots = join_lookup(
        points.withColumn("cell", F.expr(f"point div {bin_width}")),
        materialize(source_bins),
        "cell",
    )
    slots = slots.filter("point >= low AND point < high").selectExpr(
        "slot",
        "source_no",
        f"slot div {n_slots // _num_chunks(spark) + 1} AS chunk",
        "1L AS size",
    )
    return _with_prefix_sums(slots, ["source_no"], ["slot"]).selectExpr(
        "slot", "source_no", "before AS block"
    )


def _block_spans(docs_with_quotas: DataFrame, block_words: int) -> DataFrame:
    """Split documents into spans at block boundaries, reshuffling each source for every epoch."""
    doc_epochs = docs_with_quotas.filter("size > 0 AND quota > 0").selectExpr(
        "*", "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
    )
    shuffle_key = F.xxhash64("draw", "epoch")
    chunk = F.shiftright(
        shuffle_key, 64 - _num_chunks(docs_with_quotas.sparkSession).bit_length()
    )
    doc_epochs = doc_epochs.withColumns({"draw": shuffle_key, "chunk": chunk})
    doc_offsets = _with_prefix_sums(
        doc_epochs, ["source_no", "epoch"], ["draw", "row_no"]
    )
    doc_offsets = doc_offsets.withColumn(
        "start", F.expr("epoch * source_size + before")
    ).filter("start < quota")
    return (
        doc_offsets.withColumn("end", F.expr("least(start + size, quota)"))
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_words}, (end - 1) div {block_words})) AS block",
        )
        .withColumn("cut", F.expr(f"greatest(start, block * {block_words})"))
        .selectExpr(
            "source_no",
            "block",
            f"cut % {block_words} AS offset",
            "row_no",
            "epoch",
            "cut - start AS first_word",
            f"least(end, (block + 1) * {block_words}) - cut AS n_words",
        )
    )


def _num_chunks(spark: SparkSession) -> int:
    return _CHUNKS_PER_PARTITION * shuffle_partitions(spark)


def _with_prefix_sums(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` per group, without moving a whole group to one partition.

    ``chunk`` must be non-decreasing in ``order_cols``. Rows are summed within chunks, and only chunk totals across them.
    """
    chunk_keys = [*group_cols, "chunk"]

    def sum_preceding_rows(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    chunk_totals = df.groupBy(*chunk_keys).agg(F.sum("size").alias("size"))
    chunk_offsets = chunk_totals.select(
        *chunk_keys, sum_preceding_rows(group_cols, ["chunk"]).alias("carried")
    )
    local_sums = df.withColumn("within", sum_preceding_rows(chunk_keys, order_cols))
    return local_sums.join(chunk_offsets, chunk_keys).withColumn(
        "before", F.col("carried") + F.col("within")
    )
