"""Tests for source mixing: target sizes, scheduling and block packing."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from reelkit.llm.mixing import (
    golden_ratio_stride,
    mix_sources,
    round_robin_weights,
    with_target_sizes,
)
from tests.llm.corpora import (
    corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

BLOCK_WORDS = 16
SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(["B", "a", "～", "\U0001f600", None], [1, 6, 2, 2, 3], k=400)
    return create_df(
        spark,
        SCHEMA,
        *(
            (n, random_text(n, rng.randrange(40)), source)
            for n, source in enumerate(sources)
        ),
    )


def mix_with_defaults(docs, seed=0):
    return mix_sources(
        docs,
        round_robin_weights(3, 1, 2),
        scale=1.5,
        block_words=BLOCK_WORDS,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_with_defaults(docs)


def reference_capped_targets(sizes, weights, scale, max_epochs):
    """Compute target sizes as exact fractions, allocating to sources in the order they reach the epoch cap."""
    budget = Fraction(scale) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    targets = {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            budget * weights[source] / remaining_weight, max_epochs * sizes[source]
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    def compute_targets(weights, scale):
        sources = create_df(
            spark,
            "source string, source_size bigint, weight double",
            *zip("abc", [10, 100, 40], weights),
        )
        return [
            target
            for *_, target in collect_sorted_rows(with_target_sizes(sources, scale, 2))
        ]

    assert compute_targets([3, 1, 2], 1.5) == [20, 125, 80]
    assert compute_targets([3, 1, 2], 0.5) == [20, 55 / 3, 110 / 3]
    assert compute_targets([1, 0, None], 9) == [20, 0, 0]
    with pytest.raises(ValueError, match="negative"):
        compute_targets([-1, None, None], 1)


def test_accepts_weights_as_mapping_dataframe_or_expression(spark):
    docs = create_df(
        spark,
        SCHEMA,
        (1, random_text(1, 16), ""),
        (2, random_text(2, 64), None),
        (3, random_text(3, 10), "unlisted"),
    )
    weights_df = create_df(
        spark, "source string, weight int", ("", 1), (None, 1), (None, 2), ("absent", 5)
    )
    for weights in (
        {"": 1, None: 2},
        weights_df,
        F.when(F.col("source_size") > 10, F.sqrt("source_size")),
    ):
        usage = mix_sources(docs, weights).usage()
        assert collect_sorted_rows(usage.select("doc_id", "taken")) == [
            (1, 30),
            (2, 60),
            (3, 0),
        ]


def test_handles_high_cardinality_sources_with_one_hot_key(spark, no_broadcast):
    docs = spark.range(180_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7)) AS text",
        "if(id % 3 = 0, 'hot', string(id)) AS source",
    )
    mix = mix_with_defaults(docs)
    sources = (
        mix.usage()
        .groupBy("source", "source_size", "target")
        .sum("taken")
        .toPandas()
        .sort_values("source")
    )
    sizes = dict(zip(sources.source, sources.source_size.tolist()))
    targets = reference_capped_targets(
        sizes, dict(zip(sizes, cycle([3, 1, 2]))), 1.5, 2
    )
    assert len(sizes) == 120_001 and sources.target.tolist() == [
        float(targets[source]) for source in sizes
    ]
    assert sources["sum(taken)"].tolist() == [
        math.floor(targets[source]) for source in sizes
    ]
    blocks = mix.spans.join(mix.rows, "row_no").select("slot", "source").distinct()
    assert (
        len(
            set(
                blocks.selectExpr(
                    "count(*)", "count(DISTINCT slot)", "max(slot) + 1"
                ).first()
            )
        )
        == 1
    )


@pytest.mark.parametrize("n_slots", [1, 2, 6, 210, 1_000, 30_030, 10**13])
def test_golden_ratio_stride_visits_every_slot(n_slots):
    assert math.gcd(golden_ratio_stride(n_slots), n_slots) == 1
    assert abs(golden_ratio_stride(n_slots) - 0.6180339887498949 * n_slots) <= 65


def test_each_source_meets_its_target_and_samples_documents_evenly(mix):
    usage = mix.usage().toPandas().fillna({"source": "null"})
    source_order = ["B", "a", "～", "\U0001f600", "null"]
    sizes = usage.groupby("source")["size"].sum().to_dict()
    targets = reference_capped_targets(
        sizes, dict(zip(source_order, [3, 1, 2, 3, 1])), 1.5, 2
    )
    for source, rows in usage.groupby("source"):
        assert set(rows.target) == {float(targets[source])} and set(
            rows.source_size
        ) == {rows["size"].sum()}
        assert rows.taken.sum() == math.floor(targets[source])
        epochs = (rows.taken / rows["size"]).dropna()
        assert (
            epochs.max() <= 2
            and epochs.max() - epochs.min() <= 1
            and (epochs % 1 > 0).sum() <= 1
        )


def test_blocks_are_full_and_every_schedule_prefix_is_proportional(mix):
    spans = (
        mix.spans.join(mix.rows, "row_no")
        .toPandas()
        .fillna({"source": "null"})
        .sort_values(["slot", "offset"])
    )
    assert (spans.groupby("slot").n_words.cumsum() - spans.n_words).equals(spans.offset)
    assert (spans.first_word + spans.n_words <= spans["size"]).all()
    blocks = spans.groupby(["slot", "source"]).n_words.sum().reset_index()
    assert blocks.slot.tolist() == list(range(len(blocks)))
    for source, source_blocks in blocks.groupby("source"):
        assert (source_blocks.n_words.iloc[:-1] == BLOCK_WORDS).all()
        running_counts = accumulate(blocks.source == source)
        assert (
            max(
                abs(count - n_slots * len(source_blocks) / len(blocks))
                for n_slots, count in enumerate(running_counts, 1)
            )
            < 4
        )


def test_mix_depends_on_seed_but_not_on_partitioning(docs, mix, set_conf):
    def collect_layout(mix):
        return collect_sorted_rows(
            mix.spans.join(mix.rows, "row_no").select(
                "slot", "offset", "doc_id", "first_word"
            )
        )

    set_conf("spark.sql.shuffle.partitions", 3)
    assert (
        collect_layout(mix_with_defaults(docs.repartition(7)))
        == collect_layout(mix)
        != collect_layout(mix_with_defaults(docs, seed=1))
    )


def test_documents_are_repeated_by_rounded_epoch_count(docs, mix):
    epochs = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in mix.usage().where("size > 0").collect()
    }
    assert Counter(row.doc_id for row in mix.documents(docs).collect()) == +Counter(
        epochs
    )


def test_handles_edge_case_rows(spark, no_broadcast):
    docs = with_clashing_columns(
        corpus(spark, edge_case_rows()).withColumn("source", F.lit(None).cast("string"))
    )
    mix = mix_sources(docs, {None: 1}, scale=5, max_epochs=2)
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in edge_case_rows()
    ]
    assert collect_sorted_rows(
        mix.usage().select("doc_id", "size", "taken")
    ) == sort_rows((*row, 2 * row[1]) for row in sizes)
    mixed = mix.documents(docs, with_schedule=False)
    assert mixed.dtypes == docs.dtypes
    assert collect_sorted_rows(mixed.select("doc_id")) == sort_rows(
        2 * [(doc_id,) for doc_id, size in sizes if size]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_handles_corpus_without_words(spark, rows):
    usage = mix_with_defaults(create_df(spark, SCHEMA, *rows)).usage()
    assert collect_sorted_rows(usage.select("doc_id", "size", "target", "taken")) == [
        (row[0], 0, 0.0, 0) for row in rows
    ]
