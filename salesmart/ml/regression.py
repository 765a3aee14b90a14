"""Weights and log loss of a fitted multinomial logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_centred_weights(model: LogisticRegressionModel) -> np.ndarray:
    """Return one row per category: the intercept followed by the feature coefficients.

    Adding a constant to a column leaves the probabilities unchanged, so each is mean-centred.
    """
    weights = np.column_stack(
        [model.interceptVector, model.coefficientMatrix.toArray()]
    )
    return weights - weights.mean(axis=0)


def log_loss(
    model: LogisticRegressionModel, df: DataFrame, features: Sequence[str]
) -> float:
    """Return the mean negative log-likelihood of the true labels under the model."""
    inputs = ["1", *(f"`{feature}`" for feature in features)]
    logits = [
        " + ".join(f"{weight!r}d * {value}" for weight, value in zip(weights, inputs))
        for weights in get_centred_weights(model).tolist()
    ]
    # Log-sum-exp trick: subtract the largest logit to avoid overflow and underflow.
    sum_exp = " + ".join(f"exp(scores[{label}] - best)" for label in range(len(logits)))
    loss = f"best + ln({sum_exp}) - scores[int(label)]"
    scored_df = df.selectExpr("*", f"array({', '.join(logits)}) AS scores")
    return (
        scored_df.withColumn("best", F.array_max("scores"))
        .agg(F.avg(F.expr(loss)))
        .first()[0]
    )
