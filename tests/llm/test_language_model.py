"""Tests for the log-bilinear model: normalisation, training, and its exact unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelkit.llm import log_bilinear, vocabulary
from reelkit.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_texts,
    tokens,
)
from reelkit.llm.log_bilinear import LogBilinear
from tests.llm.corpora import (
    WORDS,
    corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

SMALL_SETTINGS = LanguageModelConfig(
    shortlist=30, n_classes=5, batch_size=64, waves=2, shard_tokens=900
)


def generate_markov_text(seed, n_words=60):
    """Generate words by stepping one or two positions through a 20-word cycle, with occasional rare words."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(n_words):
        state = (state + rng.randint(1, 2)) % 20
        words.append(WORDS[state] if rng.random() < 0.95 else rng.choice(WORDS))
    return words


def reference_tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.fixture(scope="module")
def training(spark):
    return corpus(
        spark, ((seed, " ".join(generate_markov_text(seed))) for seed in range(600))
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, SMALL_SETTINGS)


def test_probabilities_sum_to_one_after_any_context():
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(
        np.sort(rng.dirichlet(np.ones(50)))[::-1], 6, 3, 8, seed=0
    )
    texts = np.array([[7, 49, 0, symbol] for symbol in range(50)])
    bounds = np.arange(0, texts.size + 1, 4)
    assert np.exp(
        network.log_probabilities(texts.ravel(), bounds)[3::4]
    ) == pytest.approx(network.unigram, rel=1e-5)
    network.weights[:] = rng.normal(0, 0.5, len(network.weights))
    scores = network.log_probabilities(texts.ravel(), bounds).reshape(texts.shape)
    assert np.exp(scores[:, 3]).sum() == pytest.approx(1, abs=1e-5)
    assert (
        np.ptp(scores[:, :3], axis=0).max() < 1e-5
    ), "no context reaches into the text before"


@pytest.mark.parametrize("spread", [0.5, 4])
def test_scores_match_reference_softmax_even_when_exponentials_overflow(spread):
    rng = np.random.default_rng(1)
    network = LogBilinear.untrained(
        np.sort(rng.dirichlet(np.ones(50)))[::-1], 6, 3, 8, seed=0
    )
    network.weights[:] = rng.normal(0, spread, len(network.weights))
    embeddings, context_weights, class_vectors, member_vectors = (
        table.astype(float) for table in network.tables()
    )
    class_ids = np.repeat(np.arange(len(class_vectors)), np.diff(network.class_bounds))
    text = np.tile(rng.integers(50, size=100), 2)
    context = [50] * 3
    expected = []
    for symbol in text:
        predicted = np.append((embeddings[context].ravel() @ context_weights)[:-1], 1)
        class_logits = (
            np.log(np.bincount(class_ids, network.unigram)) + class_vectors @ predicted
        )
        member_logits = np.log(network.unigram) + member_vectors @ predicted
        log_norm = np.logaddexp.reduce(class_logits) + np.logaddexp.reduce(
            member_logits[class_ids == class_ids[symbol]]
        )
        expected.append(
            class_logits[class_ids[symbol]] + member_logits[symbol] - log_norm
        )
        context = [symbol, *context[:2]]
    assert network.log_probabilities(text, np.array([0, 200])) == pytest.approx(
        expected, abs=2e-5 * spread**3
    )


@pytest.mark.parametrize("contrast", ["_contrast", "_contrast_among_few"])
def test_training_step_matches_reference_gradient_step(contrast):
    rng = np.random.default_rng(2)
    table, predicted = (
        rng.normal(size=(n_rows, 8)).astype(np.float32) for n_rows in (12, 40)
    )
    rows = rng.integers(10, size=(4, 40))
    table_grad = np.zeros((12, 8))
    predicted_grad = np.zeros((40, 8))
    for (sample, example), row in np.ndenumerate(rows):
        error = 1 / (1 + 3 * math.exp(-table[row] @ predicted[example])) - (sample == 0)
        table_grad[row] += error * predicted[example]
        predicted_grad[example] += error * table[row]
    expected = table - 0.8 * table_grad / np.sqrt(
        1 + (table_grad**2).sum(axis=1, keepdims=True)
    )
    actual_grad = getattr(log_bilinear, contrast)(
        predicted, log_bilinear._Adagrad(table, 0.8), rows[0], rows[1:]
    )
    assert actual_grad == pytest.approx(
        predicted_grad, abs=1e-5
    ) and table == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("held_bytes, n_lookups", [(1 << 20, 1), (1, 5)])
def test_small_batches_share_one_frequent_term_lookup(
    monkeypatch, held_bytes, n_lookups
):
    lookups, ranks_in = [], vocabulary.ranks_in
    monkeypatch.setattr(
        vocabulary, "ranks_in", lambda *args: lookups.append(args) or ranks_in(*args)
    )
    monkeypatch.setattr(vocabulary, "_RANKED_BYTES", held_bytes)
    batches = (pa.record_batch({"text": ["b " * count + "rare"]}) for count in range(5))
    ranked_batches = vocabulary._iter_ranked_batches(
        batches, tokens, pa.chunked_array([["", "b"]])
    )
    assert [ranks.tolist() for *_, ranks in ranked_batches] == [
        [1] * count + [2, 0] for count in range(5)
    ]
    assert len(lookups) == n_lookups


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    words = generate_markov_text(1_000, 400)
    docs = corpus(
        spark,
        [
            (0, " ".join(words)),
            (1, " ".join(random.Random(0).sample(words, len(words)))),
        ],
    )
    ordered, shuffled = score_texts(docs, model).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.7 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )
    assert ordered.perplexity == pytest.approx(10 ** (-ordered.score / 401))


def test_tokens_outside_shortlist_share_one_symbol_weighted_by_count(spark, model):
    counts = dict(model.vocabulary.filter(~model.shortlisted).collect()) | {"unseen": 0}
    assert sum(count + 1 for count in counts.values()) == pytest.approx(
        model.network.unigram[0] * (model.n_tokens + model.n_distinct + 1)
    )
    scores = [
        row.score
        for row in score_texts(corpus(spark, enumerate(counts)), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert np.ptp(scores - np.log10([count + 1 for count in counts.values()])) < 1e-5


def test_model_is_independent_of_partitioning(training, model, set_conf):
    set_conf("spark.sql.shuffle.partitions", 3)
    assert np.array_equal(
        fit_language_model(training.repartition(7), SMALL_SETTINGS).network.weights,
        model.network.weights,
    )


def test_edge_case_rows_match_reference_counts_with_lookup_or_join(spark, no_broadcast):
    train_rows = [row for row in edge_case_rows() if len(row[1] or "") < 5_000]
    model = fit_language_model(
        with_clashing_columns(corpus(spark, train_rows)),
        LanguageModelConfig(shortlist=5, waves=1),
    )
    counts = Counter(
        token for _, text in train_rows for token in reference_tokens(text)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    rows = [*edge_case_rows(), (70, "never seen NEVER " + random_text(9, 30))]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in reference_tokens(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), base_score)
        )
    docs = with_clashing_columns(corpus(spark, rows))
    lookup_rows, join_rows = (
        collect_sorted_rows(score_texts(docs, model, frequent_terms))
        for frequent_terms in (10_000, 0)
    )
    for lookup_row, join_row, expected_row in zip(
        lookup_rows, join_rows, sort_rows(expected), strict=True
    ):
        assert lookup_row[:3] == join_row[:3] == expected_row[:3] and lookup_row[
            3
        ] == pytest.approx(expected_row[3], rel=1e-11)
        assert join_row[3:] == pytest.approx(lookup_row[3:], rel=1e-9)


def test_handles_empty_corpus(spark):
    model = fit_language_model(corpus(spark, []), LanguageModelConfig(waves=1))
    assert score_texts(corpus(spark, []), model).isEmpty()
    assert collect_sorted_rows(score_texts(corpus(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
