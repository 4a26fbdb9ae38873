"""Brute-force, single-machine reference implementations of the distributed algorithms, for small inputs."""

from collections import defaultdict

import numpy as np


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([((right - vector) ** 2).sum(axis=1) for vector in left])


def silhouette(vectors: np.ndarray, labels: np.ndarray) -> float:
    cluster_masks = {label: labels == label for label in set(labels)}
    scores = []
    for label, distances in zip(labels, squared_distances(vectors, vectors)):
        n_other_members = cluster_masks[label].sum() - 1
        a = distances[cluster_masks[label]].sum() / max(n_other_members, 1)
        b = min(
            distances[mask].mean()
            for other_label, mask in cluster_masks.items()
            if other_label != label
        )
        scores.append((b - a) / max(a, b) if n_other_members and a != b else 0.0)
    return float(np.mean(scores))


def lloyd(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    for _ in range(20):
        labels = squared_distances(vectors, centres).argmin(axis=1)
        new_centres = np.array(
            [
                vectors[labels == i].mean(axis=0) if i in labels else centre
                for i, centre in enumerate(centres)
            ]
        )
        max_shift, centres = (
            np.linalg.norm(new_centres - centres, axis=1).max(),
            new_centres,
        )
        if max_shift <= 1e-4:
            break
    return centres


def adjusted_ratings(ratings: list[tuple]) -> dict[int, float]:
    """Return the global mean plus each movie's bias, computed from ``(user, movie, rating)`` rows."""

    def compute_damped_means(residuals):
        groups = defaultdict(list)
        for key, residual in residuals:
            groups[key].append(residual)
        return {key: sum(values) / (len(values) + 5) for key, values in groups.items()}

    mean, user_biases = np.mean([rating for _, _, rating in ratings]), defaultdict(
        float
    )
    for _ in range(10):
        movie_biases = compute_damped_means(
            (movie, rating - mean - user_biases[user])
            for user, movie, rating in ratings
        )
        user_biases = compute_damped_means(
            (user, rating - mean - movie_biases[movie])
            for user, movie, rating in ratings
        )
    return {movie: mean + bias for movie, bias in movie_biases.items()}
