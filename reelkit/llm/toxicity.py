"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the dot product of their
vectors. This captures interactions, such as an insult and a group's name that are only toxic together. Features are
binary indicators of lowercased words and their stems, so a long text cannot dilute a few toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.batches import (
    TextBytes,
    to_list_array,
    lengths_to_offsets,
    find_sorted,
    flatten_list_array,
    sum_by_group,
    map_texts,
    offsets_to_group_ids,
    concat_ranges,
    iter_and_release_memory,
    iter_text_slices,
)
from reelkit.llm.corpus import text_or_empty, with_struct_fields
from reelkit.llm.training import (
    Parameters,
    sample_labelled_documents,
    minimise,
    prior_logit,
    sigmoid,
)
from reelkit.sources.scratch import materialize

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 80 << 20
THRESHOLD = 0.3
STEM_BYTES = (5, 7)

_COUNTING_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of sorted term hashes, with a global ``bias`` and per-term ``weights`` and ``factors``."""

    terms: np.ndarray
    parameters: Parameters

    def forward(
        self, term_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and the sum of its latent factors, given its vocabulary indices.

        The pairwise interaction term is computed in linear time and divided by the term count to limit its growth.
        """
        factors = self.parameters["factors"]
        factor_sums = sum_by_group(factors[term_ids], offsets)
        interactions = (factor_sums**2).sum(axis=1) - sum_by_group(
            (factors**2).sum(axis=1)[term_ids], offsets
        )
        linear = self.parameters["bias"] + sum_by_group(
            self.parameters["weights"][term_ids], offsets
        )
        return (
            sigmoid(linear + 0.5 * interactions / np.maximum(np.diff(offsets), 1)),
            factor_sums,
        )

    def gradients(
        self, term_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Parameters:
        """Compute gradients of the mean logistic loss over a batch of texts."""
        (scores, factor_sums), doc_indices = self.forward(
            term_ids, offsets
        ), offsets_to_group_ids(offsets)
        d_logits = (scores - labels) / len(labels)
        d_interactions = d_logits / np.maximum(np.diff(offsets), 1)

        def sum_by_term(values: np.ndarray) -> np.ndarray:
            return np.bincount(term_ids, values[doc_indices], len(self.terms))

        weighted_sums = np.stack(
            [sum_by_term(d_interactions * column) for column in factor_sums.T], axis=1
        )
        return {
            "bias": d_logits.sum(keepdims=True),
            "weights": sum_by_term(d_logits),
            "factors": weighted_sums
            - sum_by_term(d_interactions)[:, None] * self.parameters["factors"],
        }

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(self.forward(*lookup_term_indices(texts, self.terms))[0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    n_predictive_terms: int = 4_096,
    n_frequent_terms: int = 256,
    rank: int = 8,
    steps: int = 1_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on a sample of whole documents, capped by ``max_documents`` and ``max_bytes``.

    The vocabulary combines the top ``n_predictive_terms`` by association with the label and the top
    ``n_frequent_terms`` by document frequency, which may matter only in interactions. ``labels`` has columns
    ``(doc_id, label)``. Null labels are ignored. With no labels, every text scores 0.1.
    """
    sample = materialize(
        sample_labelled_documents(docs, labels, max_documents, max_bytes)
    )
    terms = _select_terms(sample, n_predictive_terms, n_frequent_terms)

    def encode_texts(texts: pa.Array) -> pa.Array:
        term_ids, offsets = lookup_term_indices(texts, terms)
        return to_list_array(term_ids.astype(np.int32), offsets)

    examples = sample.select(
        "draw",
        "label",
        map_texts(encode_texts, sample.text, "array<int>").alias("slots"),
    )
    examples = examples.toArrow().sort_by("draw")
    term_ids, offsets = flatten_list_array(examples["slots"].combine_chunks())
    return train(
        terms,
        term_ids.to_numpy(),
        offsets,
        examples["label"].to_numpy(),
        rank,
        steps,
        seed,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column (0 to 1), replacing any existing column of that name.

    Long texts are not truncated. Null or empty texts score the same as texts with only out-of-vocabulary terms.
    Duplicate rows get identical scores, and an empty corpus returns no rows.
    """
    return with_struct_fields(
        docs, F.struct(map_texts(model.score, text_or_empty(), "double").alias("score"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(map_texts(model.score, text_or_empty(), "double") < threshold)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every term occurrence, in no particular order."""
    text_bytes = TextBytes.of(pc.utf8_lower(texts))
    words = text_bytes.bare_words()
    doc_indices = [words.owners]
    hashes = [text_bytes.hashes(words.starts, words.ends)]
    for length in STEM_BYTES:
        long_enough = words.ends - words.starts >= length
        doc_indices.append(doc_indices[0][long_enough])
        hashes.append(
            ~text_bytes.hashes(
                words.starts[long_enough], words.starts[long_enough] + length
            )
        )
    return np.concatenate(doc_indices), np.concatenate(hashes)


def lookup_term_indices(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``terms`` of each text's distinct in-vocabulary terms, and per-text offsets."""
    doc_indices, hashes = hash_terms(texts)
    found, term_ids = find_sorted(terms, hashes)
    keys = np.sort(doc_indices[found] << 32 | term_ids)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, np.arange(len(texts) + 1))


def train(
    terms: np.ndarray,
    term_ids: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    rank: int,
    steps: int,
    seed: int,
) -> ToxicityModel:
    """Train the factorization machine on texts encoded as vocabulary indices.

    An adaptive L1 penalty (Zou, 2006) zeroes most weights: terms that are weak predictors alone are penalised more.
    """
    parameters = {
        "bias": np.array([prior_logit(labels)]),
        "weights": np.zeros(len(terms)),
        "factors": np.random.default_rng(seed).normal(0, 0.1, (len(terms), rank)),
    }
    model = ToxicityModel(terms, parameters)

    def compute_gradients(batch: np.ndarray) -> Parameters:
        lengths = offsets[batch + 1] - offsets[batch]
        return model.gradients(
            term_ids[concat_ranges(offsets[batch], lengths)].astype(int),
            lengths_to_offsets(lengths),
            labels[batch],
        )

    prior = sigmoid(parameters["bias"])
    n_docs = np.bincount(term_ids, minlength=len(terms))
    n_toxic = np.bincount(
        term_ids[np.repeat(labels == 1, np.diff(offsets))], minlength=len(terms)
    )
    lift = (
        np.abs(
            np.log((n_toxic + 4 * prior) / (n_docs - n_toxic + 4 * (1 - prior)))
            - parameters["bias"]
        )
        + 0.05
    )
    penalty = 1 / (len(labels) + 1)
    minimise(
        parameters,
        compute_gradients,
        len(labels),
        steps=steps,
        batch_size=256,
        rates={"bias": 0.15, "weights": 0.15, "factors": 0.05},
        l1={"weights": 4 * penalty / lift**4},
        l2={"weights": 0.05 * penalty, "factors": 0.5 * penalty},
        seed=seed,
    )
    return model


def _select_terms(sample: DataFrame, n_predictive: int, n_frequent: int) -> np.ndarray:
    """Select the top ``n_predictive`` terms by G-test statistic and the top ``n_frequent`` by document frequency."""
    partial_counts = sample.select("text", "label").mapInArrow(
        _count_terms, "term bigint, toxic bigint, texts bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    counts = materialize(counts.filter("texts > 1"))
    prior = F.lit(
        sample.selectExpr("(zeroifnull(sum(label)) + 1) / (count(*) + 2)").first()[0]
    )
    g_score = sum(
        F.when(
            observed > 0, observed * F.log(observed / (counts.texts * expected_rate))
        ).otherwise(0)
        for observed, expected_rate in (
            (counts.toxic, prior),
            (counts.texts - counts.toxic, 1 - prior),
        )
    )
    selected = counts.orderBy(g_score.desc(), "term").limit(n_predictive).select("term")
    selected = selected.union(
        counts.orderBy(F.desc("texts"), "term").limit(n_frequent).select("term")
    )
    return np.unique(selected.toArrow()["term"].to_numpy().view(np.uint64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_and_release_memory(batches):
        for row_slice in iter_text_slices(batch["text"], _COUNTING_BATCH_BYTES):
            doc_indices, hashes = hash_terms(batch["text"][row_slice])
            labels = batch["label"][row_slice].to_numpy()[doc_indices]
            occurrences = pa.table(
                {"term": hashes.view(np.int64), "text": doc_indices, "label": labels}
            )
            distinct = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([])
            counts = distinct.group_by("term", use_threads=False).aggregate(
                [("label", "sum"), ("label", "count")]
            )
            yield from counts.rename_columns(["term", "toxic", "texts"]).to_batches()
