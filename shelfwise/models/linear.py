"""Linear models fitted with Spark and applied as native column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearScore:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def column(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_score(
    estimator: LogisticRegression, train_df: DataFrame, features: Sequence[str]
) -> LinearScore:
    """Fit ``estimator`` on the ``label`` and ``features`` columns. Features must be non-null."""
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train_df
    )
    model = estimator.fit(vectors)
    return LinearScore(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )


def fit_ridge(
    train_df: DataFrame, prior: LinearScore, prior_weight: float = 1.0
) -> LinearScore:
    """Fit a ridge regression on ``label``, shrinking the coefficients towards ``prior``.

    ``prior`` defines the features and counts as ``prior_weight`` examples. This works at any sample
    size: empty input returns the prior, and large input approaches ordinary least squares.
    The normal equations are computed in a single aggregation.
    """
    terms = [F.lit(1.0), *map(F.col, prior.weights)]
    residual = F.col("label") - prior.column()
    sums = train_df.agg(
        *(F.sum(a * b) for a in terms for b in (*terms, residual))
    ).first()
    equations = np.array([total or 0.0 for total in sums]).reshape(len(terms), -1)
    gram = equations[:, :-1]
    moments = equations[:, -1]

    count = max(gram[0, 0], 1.0)
    variances = gram.diagonal() / count - (gram[0] / count) ** 2
    penalty = np.diag(prior_weight * np.where(variances > 1e-9, variances, 1.0))
    intercept_delta, *deltas = np.linalg.lstsq(gram + penalty, moments)[0].tolist()
    weights = {
        name: weight + delta
        for (name, weight), delta in zip(prior.weights.items(), deltas)
    }
    return LinearScore(prior.intercept + intercept_delta, weights)


def smoothed_mean(
    total: Column, count: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the mean smoothed towards ``prior``, using ``prior_weight`` as a pseudocount."""
    return (F.zeroifnull(total) + prior * prior_weight) / (count + prior_weight)
