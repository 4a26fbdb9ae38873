"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages with a single bag-level label. Passages are encoded, pooled with gated attention,
and the pooled encoding is scored. The attention weights show which passage contributed most.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelkit.llm.batches import (
    TextBytes,
    to_struct_array,
    lengths_to_offsets,
    build_byte_mask,
    sum_by_group,
    map_texts,
    offsets_to_group_ids,
    concat_ranges,
)
from reelkit.llm.corpus import text_or_empty, with_struct_fields
from reelkit.llm.training import (
    Parameters,
    sample_labelled_documents,
    minimise,
    prior_logit,
    sigmoid,
)

PASSAGE_WORDS = 48
MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_BYTES = 20 << 20

_ENCODING_BATCH_SIZE = 2_048
_WORD_BUCKETS, _LENGTH_BUCKETS = 256, 16
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,",
    "\n",
)
_BYTE_CLASS_MATRIX = np.stack(
    [build_byte_mask(chars.encode()) for chars in _BYTE_CLASSES], axis=1
).astype(np.float32)
_N_FEATURES = 256 + len(_BYTE_CLASSES) + _WORD_BUCKETS + _LENGTH_BUCKETS + 3


class _ForwardPass(NamedTuple):
    """Forward pass activations. ``pooled`` and ``scores`` are per document; the other fields are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Network weights and the mean feature vector of the training passages, used to centre inputs."""

    parameters: Parameters
    centre: np.ndarray

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> _ForwardPass:
        """Run the forward pass. Each document must have at least one passage."""
        weights = self.parameters
        doc_indices = offsets_to_group_ids(offsets)
        batches = np.split(
            features, range(_ENCODING_BATCH_SIZE, len(features), _ENCODING_BATCH_SIZE)
        )
        projected = np.vstack(
            [self._inputs(batch) @ weights["encoder"] for batch in batches]
        )
        encoded = np.tanh(projected + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, offsets[:-1])[doc_indices]
        )
        attention /= sum_by_group(attention, offsets)[doc_indices]
        pooled = sum_by_group(attention[:, None] * encoded, offsets)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Parameters:
        """Compute gradients of the mean logistic loss over a batch of documents by backpropagation."""
        weights = self.parameters
        doc_indices = offsets_to_group_ids(offsets)
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, offsets
        )
        d_logits = (scores - labels) / len(labels)
        d_attn_logits = (
            attention
            * d_logits[doc_indices]
            * ((encoded - pooled[doc_indices]) @ weights["output"])
        )
        d_gated = np.outer(d_attn_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(attention * d_logits[doc_indices], weights["output"])
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded *= 1 - encoded**2
        return {
            "encoder": self._inputs(features).T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logits @ (content * gate),
            "output": d_logits @ pooled,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's score, passage count, and the index and weight of its highest-attention passage."""
        features, offsets = extract_passage_features(texts)
        result = self.forward(features, offsets)
        top_indices = np.lexsort((-result.attention, offsets_to_group_ids(offsets)))[
            offsets[:-1]
        ]
        return to_struct_array(
            score=result.scores.round(9),
            n_passages=np.diff(offsets),
            top_passage=top_indices - offsets[:-1],
            top_attention=result.attention[top_indices].round(9),
        )

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / 64


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    hidden_size: int = 24,
    steps: int = 1_000,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on a sample of whole documents, capped by ``max_documents`` and ``max_bytes``.

    ``labels`` has columns ``(doc_id, label)``. Null labels are ignored. With no labels, every text scores 0.1.
    """

    def pack_features(texts: pa.Array) -> pa.Array:
        features, offsets = extract_passage_features(texts)
        return pa.array(
            [part.tobytes() for part in np.split(features, offsets[1:-1])], pa.binary()
        )

    sample = sample_labelled_documents(docs, labels, max_documents, max_bytes)
    sample = sample.select(
        "draw",
        "label",
        map_texts(pack_features, sample.text, "binary").alias("features"),
    )
    examples = sample.toArrow().sort_by("draw")
    packed = TextBytes.of(examples["features"].combine_chunks())
    targets = examples["label"].to_numpy()
    return train(
        packed.data.reshape(-1, _N_FEATURES),
        packed.bounds // _N_FEATURES,
        targets,
        hidden_size,
        steps,
        seed,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the columns ``score`` (0 to 1), ``n_passages``, ``top_passage`` and ``top_attention``.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words, without truncation. A null text or one
    with no words is a single passage. Attention ties go to the first passage, and duplicate rows get identical results.
    Existing columns are preserved unless an output column has the same name. An empty corpus returns no rows.
    """
    schema = "score double, n_passages bigint, top_passage bigint, top_attention double"
    return with_struct_fields(docs, map_texts(model.judge, text_or_empty(), schema))


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and per-text row offsets."""
    text_bytes = TextBytes.of(texts)
    words = text_bytes.words()
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(n_passages)
    doc_indices = offsets_to_group_ids(offsets)
    first_words = (
        (np.arange(offsets[-1]) - offsets[doc_indices])
        * n_words[doc_indices]
        // n_passages[doc_indices]
    )
    starts = text_bytes.bounds[doc_indices]
    is_continuation = first_words > 0
    starts[is_continuation] = words.starts[
        (words.bounds[doc_indices] + first_words)[is_continuation]
    ]
    passages = TextBytes(text_bytes.data, np.append(starts, len(text_bytes.data)))
    return (
        np.vstack(
            [
                _featurize_passages(passages[batch_slice])
                for batch_slice in passages.slices()
            ]
        ),
        offsets,
    )


def train(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
) -> QualityModel:
    """Train the network on passage features, grouped into documents by ``offsets``."""
    rng, labels = np.random.default_rng(seed), labels.astype(np.float32)
    initial = {
        "encoder": rng.normal(0, 0.01, (features.shape[1], hidden_size)),
        "encoder_bias": np.zeros(hidden_size),
        "content": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size)),
        "gate": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size)),
        "attention": rng.normal(0, hidden_size**-0.5, hidden_size),
        "output": np.zeros(hidden_size),
        "output_bias": np.array([prior_logit(labels)]),
    }
    mean = features.sum(axis=0) / max(len(features), 1)
    model = QualityModel(
        {name: value.astype(np.float32) for name, value in initial.items()},
        mean.astype(np.float32),
    )

    def compute_gradients(batch: np.ndarray) -> Parameters:
        lengths = offsets[batch + 1] - offsets[batch]
        return model.gradients(
            features[concat_ranges(offsets[batch], lengths)],
            lengths_to_offsets(lengths),
            labels[batch],
        )

    penalty = 0.003 / (len(labels) + 1) ** 0.5
    minimise(
        model.parameters,
        compute_gradients,
        len(labels),
        steps=steps,
        batch_size=48,
        rates=dict.fromkeys(initial, 0.05) | {"encoder": 0.02},
        l1={"encoder": 2 * penalty},
        l2={"encoder": penalty, "output": penalty}
        | dict.fromkeys(("content", "gate", "attention"), penalty / 10),
        seed=seed,
    )
    return QualityModel(
        {name: value.astype(float) for name, value in model.parameters.items()}, mean
    )


def _featurize_passages(passages: TextBytes) -> np.ndarray:
    """Compute passage features, square-root transformed and quantised to uint8.

    Features are the relative frequencies of byte values, byte classes, hashed words, word lengths and repeated words,
    plus the word count as a fraction of ``PASSAGE_WORDS``.
    """
    words = passages.words()
    n_passages = len(passages.bounds) - 1
    passage_ids = words.owners
    hashes = (passages.hashes(words.starts, words.ends) >> 32).view(np.int64)

    def compute_freqs(rows: np.ndarray, values: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            rows * n_bins + values, minlength=n_passages * n_bins
        ).astype(np.float32)
        counts = counts.reshape(-1, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    byte_freqs = compute_freqs(
        offsets_to_group_ids(passages.bounds), passages.data, 256
    )
    word_keys = passage_ids << 32 | hashes
    features = [
        byte_freqs,
        (byte_freqs.astype(float) @ _BYTE_CLASS_MATRIX).astype(np.float32),
        compute_freqs(passage_ids, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        compute_freqs(
            passage_ids,
            np.minimum(words.ends - words.starts, _LENGTH_BUCKETS) - 1,
            _LENGTH_BUCKETS,
        ),
        *(
            compute_freqs(passage_ids, np.diff(keys, prepend=-1) == 0, 2)[:, 1:]
            for keys in (word_keys, np.sort(word_keys))
        ),
        np.diff(words.bounds).astype(np.float32)[:, None] / PASSAGE_WORDS,
    ]
    return np.rint(255 * np.sqrt(np.hstack(features))).astype(np.uint8)
