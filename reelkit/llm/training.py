"""Shared classifier training utilities: bounded sampling of labelled documents and minibatch optimisation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.corpus import doc_id, text_hash, text_or_empty
from reelkit.operators.frames import create_small_df
from reelkit.sources.scratch import materialize

Parameters = dict[str, np.ndarray]

_SAMPLE_HASH_RANGE = 1 << 62


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return ``(draw, text, label)`` for a uniform sample of the documents with a binary label in ``(doc_id, label)``.

    Whole documents are selected in order of the sampling hash ``draw``, subject to ``max_documents`` and ``max_bytes``.
    Null ids and labels are ignored, rows are deduplicated, and conflicting labels resolve to 1.
    """
    label = (F.col("label").cast("int") > 0).cast("int")
    doc_labels = (
        labels.filter(label.isNotNull())
        .groupBy(doc_id())
        .agg(F.max(label).alias("label"))
    )
    hashed = docs.select(
        doc_id(),
        F.pmod(F.xxhash64(doc_id(), text_hash()), F.lit(_SAMPLE_HASH_RANGE)).alias(
            "draw"
        ),
        text_or_empty(),
    )
    sizes = hashed.select("doc_id", "draw", F.octet_length("text").alias("size"))
    candidates = materialize(sizes.join(doc_labels, "doc_id").drop("doc_id").distinct())
    # Pre-filter to about twice the required sample size to avoid sorting every candidate.
    cutoff = min(
        _SAMPLE_HASH_RANGE * (2 * max_documents + 100) // (candidates.count() + 1),
        _SAMPLE_HASH_RANGE,
    )
    selected = []
    for sample_hash, size, label_value in (
        candidates.filter(F.col("draw") < cutoff).orderBy("draw").take(max_documents)
    ):
        if size <= max_bytes:
            selected.append({"draw": sample_hash, "label": label_value})
            max_bytes -= size
    sample = hashed.join(
        F.broadcast(
            create_small_df(docs.sparkSession, selected, "draw bigint, label int")
        ),
        "draw",
    )
    return sample.select("draw", "text", "label").distinct()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log odds of the positive class. With no labels, the prior probability is 0.1."""
    return float(np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)))


def minimise(
    parameters: Parameters,
    gradient_fn: Callable[[np.ndarray], Parameters],
    n_examples: int,
    *,
    steps: int,
    batch_size: int,
    rates: Mapping[str, float],
    l1: Mapping[str, float | np.ndarray],
    l2: Mapping[str, float],
    seed: int,
) -> None:
    """Optimise parameters in place with Adam. ``gradient_fn`` maps example indices to gradients of their mean loss.

    Learning rates decay linearly to zero. L1 penalties are applied as a proximal step, which produces exact zeros.
    """
    rng = np.random.default_rng(seed)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(param) for name, param in parameters.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1 if n_examples else 1):
        batch = np.sort(
            rng.choice(n_examples, min(batch_size, n_examples), replace=False)
        )
        for name, gradient in gradient_fn(batch).items():
            param = parameters[name]
            gradient = gradient + l2.get(name, 0.0) * param
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            step_size = (
                rates[name]
                * (1 - (step - 1) / steps)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-6)
            )
            param -= step_size * exp_avg[name] / (1 - 0.9**step)
            if name in l1:
                param -= np.clip(param, -step_size * l1[name], step_size * l1[name])
