"""Shared helpers for fitting, saving and scoring models."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, when, zeroifnull

from martforge.session import create_literal_df

Fitted = TypeVar("Fitted", bound=Model)

_REGULARIZATION_STRENGTH = 0.01


@dataclass(frozen=True)
class OutlierLimits:
    """Upper bounds for clipping outliers. No row is dropped for exceeding a bound.

    Order totals are capped at ``largest_total`` in both features and spend labels. Order ages are
    capped at ``memory_days`` to limit the effect of placeholder dates. Predicted spend is capped
    at ``largest_growth`` times past spend to guard against extrapolation.
    """

    largest_total: float = 5000.0
    memory_days: int = 730
    largest_growth: float = 100.0


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the MLlib ``features`` vector column, replacing nulls with 0."""
    values = array(*(zeroifnull(feature.cast("double")) for feature in features))
    return array_to_vector(values).alias("features")


def fit(
    estimator: Estimator[Fitted],
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | float = 1.0,
) -> Fitted:
    """Fit a linear model to the training data with a weak prior.

    The prior is two low-weight rows with all-zero features, labelled 0 and 1. It is negligible
    next to real data, but keeps the fit defined when the data is empty or has only one label.
    """
    prior = create_literal_df(
        train_df.sparkSession, [(0.0,), (1.0,)], "label double"
    ).select(
        feature_vector([lit(0)] * len(features)),
        "label",
        lit(_REGULARIZATION_STRENGTH).alias("weight"),
    )
    data = train_df.select(feature_vector(features), label.cast("double"), lit(weight))
    return estimator.fit(prior.union(data), {estimator.weightCol: "weight"})


def clip_order_total(limits: OutlierLimits) -> Column:
    """Return the order total capped at ``limits.largest_total``, or null if it is not positive."""
    total = col("order_total").cast("double")
    return when(total > 0, least(total, lit(limits.largest_total)))


def build_classifier() -> LogisticRegression:
    """Build a lightly regularised logistic regression for binary classification."""
    return LogisticRegression(family="binomial", regParam=1e-3)


def score_rows(model: Model, df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the model's output columns, such as ``prediction``."""
    return model.transform(df.select("*", feature_vector(features)))


def with_probability(
    model: LogisticRegressionModel, df: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Add the positive-class ``probability``, rounded to four decimals to remove noise."""
    probability = F.round(vector_to_array(col("probability"))[1], 4)
    return score_rows(model, df, features).select(
        *df.columns, probability.alias("probability")
    )


def save_and_reload_model(model: Fitted, model_dir: str) -> Fitted:
    """Save the model to a timestamped subfolder and reload it. Earlier versions are kept."""
    path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.save(path)
    return type(model).load(path)
