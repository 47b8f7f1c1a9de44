"""Linear models fitted by MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

# A small ridge penalty keeps the weights finite under collinearity or perfect separation.
RIDGE_PENALTY = 1e-3
# The fit has converged once no weight changes by more than this in an iteration.
CONVERGENCE_TOLERANCE = 1e-2
# Round the weights so that floating-point summation order across tasks does not affect the scores.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class ModelRun:
    """A model's ``scores`` and a ``report`` of its holdout metrics compared with a baseline."""

    scores: DataFrame
    report: Mapping[str, float | None]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = [f"{weight!r}D * {feature}" for feature, weight in self.weights.items()]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        """Convert the linear predictor from log-odds to a probability."""
        return 1 / (1 + exp(-self.value()))


def _fit_glm(
    family: str, df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a GLM with IRLS, which needs far fewer passes than a gradient method for so few features."""
    if not df.selectExpr(f"min({label}) < max({label})").collect()[0][0]:
        return None
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    estimator = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=CONVERGENCE_TOLERANCE
    )
    model = estimator.fit(
        assembled_df.selectExpr("features", f"double({label}) AS label")
    )
    weights = [
        round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients.toArray()
    ]
    return LinearModel(
        round(model.intercept, WEIGHT_DECIMALS),
        dict(zip(features, weights, strict=True)),
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a logistic regression on a materialized DataFrame. Return ``None`` if the label is constant."""
    return _fit_glm("binomial", df, features, label)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a linear regression on a materialized DataFrame in one pass. Return ``None`` if the label is constant."""
    return _fit_glm("gaussian", df, features, label)


def compute_roc_auc(
    df: DataFrame, label: str, score_exprs: Mapping[str, str]
) -> dict[str, float | None]:
    """Compute the ROC AUC of each named score: the probability that a positive row outranks a negative one.

    Scores are rounded to three decimal places, so they should be probabilities or on a log scale. The
    AUC is ``None`` unless both classes are present.
    """
    stack_args = ", ".join(
        f"'{name}', rint(1000 * ({score_sql}))"
        for name, score_sql in score_exprs.items()
    )
    auc_df = (
        df.selectExpr(
            f"{label} AS label",
            f"stack({len(score_exprs)}, {stack_args}) AS (name, score)",
        )
        .groupBy("name", "score")
        .agg(expr("count_if(label = 1) AS hits"), expr("count_if(label = 0) AS misses"))
        .selectExpr(
            "*",
            "sum(misses) OVER (PARTITION BY name ORDER BY score) - misses / 2 AS outranked",
        )
        .groupBy("name")
        .agg(expr("try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses))"))
    )
    return dict.fromkeys(score_exprs) | dict(auc_df.collect())
