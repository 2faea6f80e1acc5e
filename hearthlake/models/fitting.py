"""Shared model fitting: log-linear regression for amounts, logistic for probabilities."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, exp, expr, lit, log

from hearthlake.functions.measures import clamp
from hearthlake.operators.joins import null_safe_join
from hearthlake.session import materialize

HOLD_OUT_MODULUS = 5

_REG_PARAM = 1e-3
# Shrinkage prior: at this many listings, a location is weighted equally with the wider market.
_PLACE_PRIOR_LISTINGS = 3
# Cap on log residuals, to limit the influence of a mistyped price on its location effect.
_MAX_RESIDUAL = 1.0


def is_held_out() -> Column:
    """Return a predicate for the fixed 20% of listing ids used for testing, never training."""
    return col("zpid") % HOLD_OUT_MODULUS == 0


class LinearModel(NamedTuple):
    """Fitted linear coefficients that can be persisted and applied without refitting."""

    intercept: float = 0.0
    weights: Sequence[float] = ()

    def of(self, features: Sequence[Column]) -> Column:
        """Return the linear predictor as a native expression, which allows predicate pushdown."""
        terms = [
            feature * weight
            for feature, weight in zip(features, self.weights)
            if weight
        ]
        return sum(terms, lit(self.intercept))

    def chance(self, features: Sequence[Column]) -> Column:
        """Convert the linear predictor from log odds to a probability."""
        return 1 / (1 + exp(-self.of(features)))


def fit_linear_model(
    df: DataFrame, features: Sequence[Column], estimator: Estimator
) -> LinearModel:
    """Fit `estimator` on the rows with a non-null `label`."""
    train_df = df.filter("label IS NOT NULL")
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*features)))
    )
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())


def fit_chance(df: DataFrame, label: Column, features: Sequence[Column]) -> LinearModel:
    """Fit a logistic regression on the rows where `label` is not null.

    With a single class, the model always predicts that class; with no labels, it predicts 0.5.
    """
    df = df.withColumn("label", label.cast("double"))
    positive_rate = df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return LinearModel({None: 0.0, 0.0: -math.inf, 1.0: math.inf}[positive_rate])
    return fit_linear_model(
        df, features, LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
    )


def estimate_amount(
    df: DataFrame,
    target: Column,
    features: Sequence[Column],
    places: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Add a positive `estimate` from a log-linear model fitted where `target` is not null.

    Each grouping in `places`, coarsest first, then adds its mean residual as a location effect,
    shrunk towards zero for small groups. This gives tens of thousands of ZIP codes their own
    effect without adding features to the regression. Estimates are clamped to the observed
    target range, and default to 1 when there is no training data.
    """
    df = df.withColumn("label", log(target))
    min_label, max_label = df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return df.withColumn("estimate", exp(lit(min_label or 0.0))).drop("label")

    regression = LinearRegression(solver="normal", regParam=_REG_PARAM)
    scored = df.withColumn(
        "prediction", fit_linear_model(df, features, regression).of(features)
    )
    scored = materialize(scored) if places else scored

    residual = clamp(col("label") - col("prediction"), -_MAX_RESIDUAL, _MAX_RESIDUAL)
    effect = F.sum(residual) / (count("label") + _PLACE_PRIOR_LISTINGS)
    for group_cols in places:
        effects = scored.groupBy(*group_cols).agg(
            coalesce(effect, lit(0.0)).alias("level")
        )
        scored = null_safe_join(scored, effects, group_cols)
        scored = scored.withColumn("prediction", expr("prediction + level")).drop(
            "level"
        )
    estimate = exp(clamp(col("prediction"), min_label, max_label))
    return scored.withColumn("estimate", estimate).drop("label", "prediction")


def estimate_probability(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> DataFrame:
    """Fit a model on `df` with `fit_chance` and add its predicted probability as `chance`."""
    return df.withColumn("chance", fit_chance(df, label, features).chance(features))
