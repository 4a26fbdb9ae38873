"""Train a rating model and evaluate it on held-out ratings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelkit.operators.biases import fit_biases_until_converged, hold_out_latest
from reelkit.sources.scratch import materialize

log = logging.getLogger(__name__)


def predict_newest_ratings(
    latest_ratings: DataFrame,
) -> tuple[DataFrame, dict[str, float]]:
    """Predict each active user's most recent rating with a model trained on all other ratings.

    Returns the held-out rows with ``predicted_rating``, and the RMSE of both the model and a baseline
    that predicts each movie's mean rating.
    """
    training, held_out = hold_out_latest(latest_ratings)
    metrics = Observation()
    predictions = fit_biases_until_converged(training).predict(held_out)
    observed = predictions.observe(
        metrics,
        F.expr("sqrt(avg(pow(predicted_rating - rating, 2))) AS model_rmse"),
        F.expr("sqrt(avg(pow(movie_mean - rating, 2))) AS movie_mean_rmse"),
    )
    result = materialize(observed.drop("movie_mean"))
    log.info("Error on held-out ratings: %s", metrics.get)
    return result, metrics.get
