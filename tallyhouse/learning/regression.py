"""Logistic regression over column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import checkpoint_with_metrics

_RIDGE_PENALTY = 1.0


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on non-null features and return the predicted probability as a column expression.

    Fitting takes a few distributed passes, each of which aggregates a small matrix. The ridge penalty limits
    overfitting on small training sets. If all labels are identical, the features are uninformative and the result
    falls back to Laplace's rule of succession: 0.5 for an empty training set, and never 0 or 1.
    """
    train_df, metrics = checkpoint_with_metrics(
        train_df.select(
            F.array(*features).cast("array<double>").alias("x"),
            label.cast("double").alias("label"),
        ),
        count=F.count("*"),
        hits=F.count_if(F.col("label") == 1),
    )
    if metrics["hits"] in (0, metrics["count"]):
        return F.lit((metrics["hits"] + 1) / (metrics["count"] + 2))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY / metrics["count"], tol=1e-3
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("x")))
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
