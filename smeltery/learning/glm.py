"""Generalized linear models, fitted with Spark ML and returned as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ridge penalty strength, in examples: small training sets shrink toward the mean, large ones are barely regularized.
PRIOR_EXAMPLES = 5
MIN_PENALTY = 1e-4


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | int = 1,
) -> Column:
    """Fit a logistic regression to a label in [0, 1] and return the prediction as an expression over `features`."""
    return _fit_glm("binomial", examples, features, label, weight)


def fit_poisson_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | int = 1,
) -> Column:
    """Fit a Poisson regression to a count label and return the prediction as an expression over `features`."""
    return _fit_glm("poisson", examples, features, label, weight)


def _fit_glm(
    family: str,
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | int,
) -> Column:
    numeric_features = [feature.cast("double") for feature in features]
    train_df = examples.select(
        array_to_vector(F.array(*numeric_features)).alias("features"),
        label.cast("double").alias("label"),
        F.lit(weight).cast("double").alias("weight"),
    ).persist()
    try:
        weighted_sum = F.sum(F.col("label") * F.col("weight"))
        total_weight, label_sum, label_varies = train_df.agg(
            F.sum("weight"), weighted_sum, F.min("label") < F.max("label")
        ).first()
        if not label_varies:
            return F.lit(label_sum / total_weight if total_weight else 0.0)
        penalty = MIN_PENALTY + PRIOR_EXAMPLES / total_weight
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=penalty, tol=1e-2
        )
        model = estimator.fit(train_df)
    finally:
        train_df.unpersist()
    terms = (
        feature * coefficient
        for feature, coefficient in zip(
            numeric_features, model.coefficients.toArray().tolist()
        )
    )
    linear_predictor = sum(terms, F.lit(model.intercept))
    return (
        1 / (1 + F.exp(-linear_predictor))
        if family == "binomial"
        else F.exp(linear_predictor)
    )
