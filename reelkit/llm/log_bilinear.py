"""A class-factored log-bilinear language model over a fixed vocabulary, trained and applied within a single task.

The context embeddings are projected linearly to a predicted vector, whose dot product with a candidate's embedding
adjusts the candidate's unigram log-probability (Mnih and Teh, 2012). A symbol is predicted in two steps, class and
then member, so exact normalisation needs two small matrix products. Training skips normalisation by using
noise-contrastive estimation (NCE): each step learns to distinguish the target from a few unigram noise samples.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np

from reelkit.llm.batches import sum_by_group, offsets_to_group_ids
from reelkit.llm.training import sigmoid

_SCORING_BATCH_SIZE = 1 << 12
_MAX_LOGITS_PER_BATCH = 1 << 16
# A sum of exponentials neither overflows nor underflows in float32 while its logarithm is below this magnitude.
_SAFE_LOGARITHM = 50


@dataclass(frozen=True)
class LogBilinear:
    """A model holding the symbols' ``unigram`` probabilities, class boundaries, and all ``weights`` as a flat array."""

    unigram: np.ndarray
    class_bounds: np.ndarray
    context: int
    width: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, n_classes: int, context_size: int, dim: int, seed: int
    ) -> LogBilinear:
        """Initialise a model equal to the unigram model. Frequent symbols should come first, and get small classes."""
        cumulative_mass = np.cumsum(np.sqrt(unigram))
        class_starts = np.searchsorted(
            cumulative_mass, cumulative_mass[-1] * np.arange(n_classes) / n_classes
        )
        class_bounds = np.unique(np.append(class_starts, len(unigram)))
        n_rows = 2 * len(unigram) + context_size * dim + len(class_bounds)
        model = cls(
            unigram, class_bounds, context_size, dim, np.zeros(n_rows * dim, np.float32)
        )
        embeddings, projection, _, _ = model.tables()
        embeddings[:] = np.random.default_rng(seed).normal(0, 0.05, embeddings.shape)
        projection[:] = np.tile(np.eye(dim), (context_size, 1)) / context_size**0.5
        return model

    def tables(self) -> list[np.ndarray]:
        """Return weight views: input embeddings (start symbol last), position matrices, class and member vectors."""
        sizes = [
            0,
            len(self.unigram) + 1,
            self.context * self.width,
            len(self.class_bounds) - 1,
            len(self.unigram),
        ]
        return [
            self.weights.reshape(-1, self.width)[low:high]
            for low, high in pairwise(accumulate(sizes))
        ]

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's exactly normalised natural log-probability, given the preceding symbols in its text."""
        _, _, class_vectors, member_vectors = self.tables()
        class_priors = sum_by_group(self.unigram, self.class_bounds)
        class_ids = offsets_to_group_ids(self.class_bounds)
        contexts = self._contexts(symbols, offsets)
        log_probs = np.empty(len(symbols))
        vectors = class_vectors[class_ids] + member_vectors
        log_priors = np.log(class_priors[class_ids] * self.unigram)
        classes = class_ids.astype(np.uint16).take(symbols)
        indices_by_class = np.split(
            np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes))
        )
        for indices, (low, high) in zip(indices_by_class, pairwise(self.class_bounds)):
            for batch in (
                indices[start : start + _SCORING_BATCH_SIZE]
                for start in range(0, len(indices), _SCORING_BATCH_SIZE)
            ):
                targets = symbols.take(batch)
                predicted = self._predict(contexts.take(batch, axis=0))[1]
                log_z = _log_partition(predicted, class_vectors, class_priors)
                log_z += _log_partition(
                    predicted, member_vectors[low:high], self.unigram[low:high]
                )
                log_probs[batch] = (
                    log_priors.take(targets)
                    + _row_sums(predicted * vectors.take(targets, axis=0))
                    - log_z
                )
        return log_probs

    def trained(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        learning_rate: float,
        n_noise: int,
        batch_size: int,
        seed: int,
    ) -> LogBilinear:
        """Return a copy of the model trained for one NCE epoch, with the examples shuffled."""
        model = replace(self, weights=self.weights.copy())
        rng = np.random.default_rng(seed)
        embeddings, projection, class_vectors, member_vectors = model.tables()
        embedding_opt, class_opt, member_opt = (
            _Adagrad(t, learning_rate)
            for t in (embeddings, class_vectors, member_vectors)
        )
        projection_opt = _Adagrad(projection, learning_rate / 10)
        sampler = _NoiseSampler(self.unigram, self.class_bounds, rng)
        contexts = self._contexts(symbols, offsets)
        class_ids = offsets_to_group_ids(self.class_bounds)
        order = rng.permutation(len(symbols))
        for batch in (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        ):
            batch_contexts = contexts.take(batch, axis=0).astype(np.intp)
            targets = symbols.take(batch)
            stacked, predicted = model._predict(batch_contexts)
            classes = class_ids.take(targets)
            grad_predicted = _contrast_among_few(
                predicted, class_opt, classes, sampler.classes(len(batch), n_noise)
            )
            grad_predicted += _contrast(
                predicted, member_opt, targets, sampler.members(classes, n_noise)
            )
            grad_predicted[:, -1] = 0
            embedding_opt.descend_rows(
                batch_contexts.ravel(),
                _as_complex_pairs(
                    (grad_predicted @ projection.T.copy()).reshape(-1, self.width)
                ),
            )
            projection_opt.descend(stacked.T @ grad_predicted)
        return model

    def _contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's context, most recent first, padded with the start symbol at the beginning of a text."""
        bos_id = len(self.unigram)
        positions = np.arange(len(symbols)) + self.context * (
            offsets_to_group_ids(offsets) + 1
        )
        padded = np.full(
            len(symbols) + self.context * len(offsets),
            bos_id,
            np.min_scalar_type(bos_id),
        )
        padded[positions] = symbols
        return np.stack(
            [padded[positions - lag] for lag in range(1, self.context + 1)], axis=1
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the stacked context embeddings and the predicted vectors, whose last coordinate is 1 for the bias."""
        embeddings, projection, _, _ = self.tables()
        stacked = embeddings.take(contexts, axis=0).reshape(
            len(contexts), len(projection)
        )
        predicted = stacked @ projection
        predicted[:, -1] = 1
        return stacked, predicted


class _Adagrad:
    """Row-wise Adagrad optimiser that updates a table in place, with one decaying step size per row."""

    def __init__(self, table: np.ndarray, learning_rate: float) -> None:
        self.table = table
        self._rate = learning_rate
        self._history = np.ones(len(table), np.float32)

    def descend(self, gradients: np.ndarray) -> None:
        """Apply a dense gradient update to all rows."""
        self.table -= (
            gradients
            * self._step_sizes(slice(None), _row_sums(np.square(gradients)))[:, None]
        )

    def descend_rows(self, rows: np.ndarray, gradients: Iterable[np.ndarray]) -> None:
        """Apply a sparse update, summing the gradients of duplicate rows.

        Gradients are passed as column pairs, each small enough to fit in the CPU cache.
        """
        row_mask = np.zeros(len(self.table), bool)
        inverse = np.empty(len(self.table), np.intp)
        row_mask[rows] = True
        (unique_rows,) = row_mask.nonzero()
        inverse[unique_rows] = np.arange(len(unique_rows))
        inverse = inverse.take(rows)
        grad_sums = np.zeros((self.table.shape[1] // 2, len(unique_rows)), np.complex64)
        for grad_sum, column in zip(grad_sums, gradients):
            np.add.at(grad_sum, inverse, column)
        updates = grad_sums.view(np.float32)
        squares = np.einsum("ij,ij->j", updates, updates)
        updates *= _repeat_twice(
            self._step_sizes(unique_rows, squares[::2] + squares[1::2])
        )
        new_weights = self.table.take(unique_rows, axis=0)
        new_weights -= grad_sums.T.copy().view(np.float32)
        # Writing a row back as a single void value is faster than writing it as floats.
        row_dtype = f"V{self.table.strides[0]}"
        self.table.view(row_dtype).put(unique_rows, new_weights.view(row_dtype))

    def _step_sizes(
        self, rows: np.ndarray | slice, squared_norms: np.ndarray
    ) -> np.ndarray:
        self._history[rows] = accumulator = self._history[rows] + squared_norms
        return self._rate / np.sqrt(accumulator)


class _NoiseSampler:
    """Samples classes, or members of given classes, from the unigram distribution using quantile lookup tables."""

    _CLASS_QUANTILES, _MEMBER_QUANTILES = 1 << 16, 1 << 14

    def __init__(
        self, unigram: np.ndarray, class_bounds: np.ndarray, rng: np.random.Generator
    ) -> None:
        def quantiles(mass: np.ndarray, count: int) -> np.ndarray:
            return np.searchsorted(
                np.cumsum(mass), (np.arange(count) + 0.5) / count * mass.sum()
            )

        members = [
            low + quantiles(unigram[low:high], self._MEMBER_QUANTILES)
            for low, high in pairwise(class_bounds)
        ]
        self._classes = quantiles(
            sum_by_group(unigram, class_bounds), self._CLASS_QUANTILES
        ).astype(np.uint16)
        self._members = np.concatenate(members).astype(np.uint16)
        self._random = rng

    def classes(self, n_examples: int, n_noise: int) -> np.ndarray:
        return self._classes.take(
            self._draws(self._CLASS_QUANTILES, n_examples, n_noise)
        )

    def members(self, classes: np.ndarray, n_noise: int) -> np.ndarray:
        quantile_indices = self._draws(self._MEMBER_QUANTILES, len(classes), n_noise)
        return self._members.take(classes * self._MEMBER_QUANTILES + quantile_indices)

    def _draws(self, n_quantiles: int, n_examples: int, n_noise: int) -> np.ndarray:
        """Sample quantile indices from the high bits of random uint32s, which is cheaper than bounded sampling."""
        random_bits = self._random.integers(
            1 << 32, size=(n_noise, n_examples), dtype=np.uint32
        )
        return random_bits >> (33 - n_quantiles.bit_length())


def _contrast(
    predicted: np.ndarray, optimiser: _Adagrad, targets: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Apply one NCE update to the target and noise vectors, and return the gradient with respect to ``predicted``."""
    rows = np.vstack([targets, noise]).astype(np.intp)
    vectors = optimiser.table.take(rows, axis=0)
    grad_logits = _logistic_gradients(_row_sums(vectors * predicted))
    factors = _repeat_twice(grad_logits)
    columns = _as_complex_pairs(predicted).copy().view(np.float32)
    optimiser.descend_rows(
        rows.ravel(),
        ((factors * column).view(np.complex64).ravel() for column in columns),
    )
    return np.einsum("ki,kid->id", grad_logits, vectors)


def _contrast_among_few(
    predicted: np.ndarray, optimiser: _Adagrad, targets: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Apply a dense NCE update, for small tables where full matrix products are cheaper than gather and scatter."""
    logits = predicted @ optimiser.table.T.copy()
    flat_indices = np.vstack([targets, noise]) + np.arange(
        0, logits.size, len(optimiser.table)
    )
    grad_logits = np.zeros_like(logits)
    np.add.at(
        grad_logits.ravel(),
        flat_indices.ravel(),
        _logistic_gradients(logits.take(flat_indices)).ravel(),
    )
    grad_predicted = grad_logits @ optimiser.table
    optimiser.descend(grad_logits.T @ predicted)
    return grad_predicted


def _logistic_gradients(logits: np.ndarray) -> np.ndarray:
    """Return the logistic loss gradients, given target logits in the first row and noise logits in the rest."""
    gradients = sigmoid(logits - math.log(len(logits) - 1))
    gradients[0] -= 1
    return gradients


def _as_complex_pairs(matrix: np.ndarray) -> np.ndarray:
    """View pairs of adjacent columns as complex numbers, which halves the cost of scattering them."""
    return matrix.view(np.complex64).T


def _repeat_twice(values: np.ndarray) -> np.ndarray:
    """Repeat each value twice, to scale both components of a column pair."""
    return (values * np.complex64(1 + 1j)).view(np.float32)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis using a matrix product, which is faster than a reduction when the axis is short."""
    return values @ np.ones(values.shape[-1], values.dtype)


def _log_partition(
    predicted: np.ndarray, vectors: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Compute ``log(sum(priors * exp(vectors @ p)))`` for each predicted vector ``p``."""
    totals = np.empty(len(predicted), np.float32)
    batch_size = max(_MAX_LOGITS_PER_BATCH // len(vectors), 1)
    columns = vectors.T.copy()
    weights = priors.astype(np.float32)
    with np.errstate(all="ignore"):
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(predicted), batch_size)
        ):
            logits = predicted[batch] @ columns
            totals[batch] = np.exp(logits, out=logits) @ weights
        log_z = np.log(totals, dtype=float)
    is_unstable = ~(np.abs(log_z) < _SAFE_LOGARITHM)
    if is_unstable.any():
        log_z[is_unstable] = np.logaddexp.reduce(
            predicted[is_unstable] @ columns + np.log(priors), axis=1
        )
    return log_z
