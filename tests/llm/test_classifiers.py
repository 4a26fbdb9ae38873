"""Tests for the quality and toxicity classifiers: gradient checks, training and edge-case input."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelkit.llm.quality import (
    PASSAGE_WORDS,
    QualityModel,
    fit_quality,
    extract_passage_features,
    score_quality,
)
from reelkit.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from reelkit.llm.training import sample_labelled_documents
from tests.llm.corpora import corpus, edge_case_rows, random_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

# Made-up placeholders for insults and identity terms.
INSULTS = ("grubnik", "snarfle", "blorp")
GROUPS = ("zentians", "quolls", "vexfolk")
CLASSIFIERS = {
    "quality": (fit_quality, score_quality),
    "toxicity": (fit_toxicity, score_toxicity),
}


def make_labels_df(spark, pairs):
    return create_df(spark, "doc_id bigint, label int", *pairs)


def assert_gradients(parameters, predict, gradients, labels):
    """Check gradients against central differences of the logistic loss, along a random direction per parameter."""
    for name, value in parameters.items():
        direction = 1e-6 * np.random.default_rng(0).normal(size=value.shape)
        losses = []
        for sign in (1, -1):
            parameters[name] = value + sign * direction
            losses.append(-np.log(np.where(labels, predict(), 1 - predict())).mean())
        parameters[name] = value
        assert (gradients[name] * direction).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2, rel=1e-4
        ), name


def test_attention_network_gradients_match_finite_differences():
    features, offsets = extract_passage_features(
        pa.array(
            [random_text(0, 150), "", random_text(1, 60).upper() + random_text(2, 70)]
        )
    )
    shapes = {
        "encoder": (features.shape[1], 5),
        "content": (5, 5),
        "gate": (5, 5),
        "output_bias": 1,
    }
    shapes |= dict.fromkeys(("encoder_bias", "attention", "output"), 5)
    rng = np.random.default_rng(1)
    labels = np.array([1, 0, 0])
    model = QualityModel(
        {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()},
        features.mean(axis=0),
    )
    gradients = model.gradients(features, offsets, labels)
    assert_gradients(
        model.parameters,
        lambda: model.forward(features, offsets).scores,
        gradients,
        labels,
    )


def test_factorization_machine_pairwise_interactions_and_gradients():
    rng = np.random.default_rng(2)
    labels = np.array([1, 0, 1])
    weights = rng.normal(size=5)
    factors = rng.normal(size=(5, 3))
    model = ToxicityModel(
        np.arange(5), {"bias": np.array([-1.0]), "weights": weights, "factors": factors}
    )
    feature_indices = np.array([0, 2, 4, 1, 2])
    offsets = np.array([0, 3, 3, 5])
    interactions = (
        factors[0] @ factors[2] + factors[0] @ factors[4] + factors[2] @ factors[4]
    )
    logit = -1 + weights[[0, 2, 4]].sum() + interactions / 3
    assert model.forward(feature_indices, offsets)[0][0] == pytest.approx(
        1 / (1 + np.exp(-logit))
    )
    gradients = model.gradients(feature_indices, offsets, labels)
    assert_gradients(
        model.parameters,
        lambda: model.forward(feature_indices, offsets)[0],
        gradients,
        labels,
    )


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    def make_document(doc_id):
        passages = [
            random_text(100 * doc_id + position, PASSAGE_WORDS)
            for position in range(12 + doc_id % 20)
        ]
        if doc_id % 2 == 0:
            # Deliberately corrupt one passage in each negative example.
            passages[doc_id % 11] = passages[doc_id % 11].replace(" ", "## ")
        return " ".join(passages)

    docs = corpus(spark, ((doc_id, make_document(doc_id)) for doc_id in range(260)))
    model = fit_quality(
        docs,
        make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(160))),
        steps=400,
    )
    for row in score_quality(docs.filter("doc_id >= 160"), model).collect():
        assert (row.score > 0.5) == (
            row.doc_id % 2 == 1
        ) and row.n_passages == 12 + row.doc_id % 20
        assert row.doc_id % 2 or (
            row.top_passage == row.doc_id % 11 and row.top_attention > 0.5
        )


def test_factorization_machine_learns_non_additive_interactions(spark):
    """Each insult is toxic with one group only, so every single word is equally common under both labels."""
    rng, rows = random.Random(3), []
    for doc_id in range(1_500):
        insult, group = rng.randrange(3), rng.randrange(3)
        words = [
            *random_text(doc_id, 12).split(),
            INSULTS[insult].upper() + "!",
            GROUPS[group],
        ]
        rows.append(
            (doc_id, " ".join(rng.sample(words, len(words))), int(insult == group))
        )
    docs = create_df(spark, "doc_id bigint, text string, label int", *rows)
    model = fit_toxicity(docs, docs.filter("doc_id < 1200"))
    holdout_df = score_toxicity(docs.filter("doc_id >= 1200"), model)
    assert holdout_df.filter("(score >= 0.3) = (label = 1)").count() >= 0.97 * 300


def test_detects_toxic_words_at_end_of_long_text(spark):
    rows = [
        (
            n,
            random_text(n, 20 + n)
            + f" “{INSULTS[n % 3]}”, {INSULTS[n % 2]}" * (n % 5 == 0),
        )
        for n in range(300)
    ]
    model = fit_toxicity(
        corpus(spark, rows),
        make_labels_df(spark, ((n, int(n % 5 == 0)) for n in range(300))),
        steps=300,
    )
    long_text = random_text(0, 80_000)
    docs = with_clashing_columns(
        corpus(
            spark,
            [(1, long_text), (2, f"{long_text} Blorp snarfle"), (3, None), (3, None)],
        )
    )
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.dtypes == docs.dtypes and collect_sorted_rows(
        non_toxic_df.select("doc_id")
    ) == [(1,), (3,), (3,)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = corpus(
        spark,
        [(n, "ten bytes!") for n in range(300)] + [(0, "ten bytes!"), (None, "no id")],
    )
    labels = make_labels_df(
        spark,
        [(n, None if n % 3 == 2 else n % 3) for n in range(300)]
        + [(0, 1), (None, 1), (999, 1)],
    )
    assert collect_sorted_rows(
        sample_labelled_documents(docs, labels, 1_000, 10**6).groupBy("label").count()
    ) == [(0, 99), (1, 101)]
    assert sample_labelled_documents(docs, labels, 1_000, 75).count() == 7
    sample = collect_sorted_rows(sample_labelled_documents(docs, labels, 20, 10**6))
    assert len(sample) == 20 and sample == collect_sorted_rows(
        sample_labelled_documents(docs.repartition(5), labels, 20, 10**6)
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_edge_case_rows(spark, name):
    fit, score = CLASSIFIERS[name]
    docs = with_clashing_columns(corpus(spark, edge_case_rows()))
    model = fit(
        docs,
        make_labels_df(spark, [(n, n % 2) for n in range(60)] + [(None, 1), (3, None)]),
        steps=20,
    )
    scored_df = score(docs.repartition(3), model)
    assert scored_df.columns.count("score") == 1 and set(docs.columns) <= set(
        scored_df.columns
    )
    rows = scored_df.select("text", "score").collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_empty_labels_and_corpus(spark, name):
    fit, score = CLASSIFIERS[name]
    model = fit(corpus(spark, []), make_labels_df(spark, []))
    assert score(corpus(spark, []), model).isEmpty()
    scored_df = score(corpus(spark, [(1, None), (2, "a b")]), model)
    assert [row.score for row in scored_df.collect()] == pytest.approx([0.1, 0.1])
