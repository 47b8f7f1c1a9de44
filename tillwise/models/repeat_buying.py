"""The BG/NBD model of repeat purchasing and unobserved dropout.

See Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (2005). A customer buys at a rate
drawn from Gamma(r, alpha), and churns after each repeat purchase with a probability drawn from Beta(a, b).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from tillwise.functions.literals import typed_literal
from tillwise.operators.totals import with_snapshot
from tillwise.schemas import to_ddl
from tillwise.sources.scratch import materialize

PARAMETERS = ("r", "alpha", "a", "b")
# Parameters are optimized in log space, clipped to [-LOG_BOUND, LOG_BOUND].
LOG_BOUND = 20.0
MAX_ITERATIONS = 200
# The fit has converged once a step improves the mean log-likelihood by less than this.
MIN_IMPROVEMENT = 1e-6
# A mean dropout probability below this is treated as zero.
NO_DROPOUT_THRESHOLD = 1e-4
# Step size for finite differences, and the step multipliers tried in the line search.
FINITE_DIFF_STEP = 1e-3
STEP_SCALES = (2.0, 1.0, 0.5, 0.1, 0.01)

# The log-odds that a repeat buyer has churned since their last purchase.
_LOG_ODDS_CHURNED = "ln(a / (b + (repeats - 1))) + (r + repeats) * log1p((age_days - last_day) / (alpha + last_day))"

Objective = Callable[[np.ndarray], np.ndarray]


def build_purchase_histories(sales_df: DataFrame) -> DataFrame:
    """Summarize each customer's purchases as the BG/NBD frequency, recency and age.

    ``repeats`` is the number of repeat purchase days. ``last_day`` and ``age_days`` are the calendar
    days from the first purchase to the last purchase and to the snapshot date, respectively.
    """
    customers_df = (
        sales_df.filter("invoice_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("count(DISTINCT date(invoice_date)) - 1 AS repeats"),
            expr("min(invoice_date) AS first_purchase"),
            expr("max(invoice_date) AS last_purchase"),
        )
    )
    return with_snapshot(materialize(customers_df, "buying-days")).selectExpr(
        "customer_id",
        "repeats",
        "bigint(datediff(last_purchase, first_purchase)) AS last_day",
        "bigint(datediff(snapshot, first_purchase)) AS age_days",
    )


def _timing_log_likelihoods(
    history_counts_df: DataFrame, candidates: np.ndarray
) -> np.ndarray:
    """Compute the part of the log-likelihood that depends on purchase timing, for each row of parameters."""
    candidates_json = json.dumps(
        [dict(zip(PARAMETERS, row, strict=True)) for row in candidates]
    )
    array_type = f"array<struct<{to_ddl(dict.fromkeys(PARAMETERS, 'double'))}>>"
    softplus_sql = "greatest(gone, 0) + log1p(exp(-abs(gone)))"
    totals_df = (
        history_counts_df.select(
            "*",
            posexplode(typed_literal(candidates_json, array_type)).alias(
                "place", "candidate"
            ),
        )
        .select("*", "candidate.*")
        .selectExpr(
            "*", f"if(repeats > 0, {_LOG_ODDS_CHURNED}, double('-inf')) AS gone"
        )
        .groupBy("place")
        .agg(
            expr(
                f"sum(count * ({softplus_sql} - (r + repeats) * log1p(age_days / alpha)))"
            )
        )
    )
    return np.array([total for _, total in sorted(totals_df.collect())])


def build_log_likelihood_objective(histories_df: DataFrame) -> Objective:
    """Build a function that computes the mean log-likelihood for a batch of log-parameter vectors.

    Each call makes one Spark pass over the distinct purchase histories.
    """
    # The aggregated table is small but expensive per row, so materialize it with one partition per core.
    num_cores = histories_df.sparkSession.sparkContext.defaultParallelism
    history_counts_df = materialize(
        histories_df.groupBy("repeats", "last_day", "age_days")
        .count()
        .repartition(num_cores),
        "histories",
    )
    # Safe to collect: a customer has at most one repeat per day, so the date range bounds the row count.
    repeats, customer_counts = np.array(
        history_counts_df.groupBy("repeats").sum("count").collect()
    ).T
    tail_shares = (
        1 - np.cumsum(np.bincount(repeats, customer_counts)) / customer_counts.sum()
    )
    k = np.arange(len(tail_shares))

    def mean_log_likelihood(log_params: np.ndarray) -> np.ndarray:
        candidates = np.exp(log_params)
        r, alpha, a, b = candidates.T[:, :, None]
        # The gamma and beta functions reduce to one factor per repeat purchase, independent of its timing.
        frequency_term = np.log((r + k) / alpha * (b + k) / (a + b + k)) @ tail_shares
        return (
            frequency_term
            + _timing_log_likelihoods(history_counts_df, candidates)
            / customer_counts.sum()
        )

    return mean_log_likelihood


def _newton_step(values: np.ndarray, num_params: int) -> np.ndarray:
    """Compute a Newton ascent step from objective values on the finite-difference stencil, ordered as in ``maximize``."""
    centre = values[0]
    forward = values[1 : num_params + 1]
    backward = values[num_params + 1 : 2 * num_params + 1]
    hessian = np.diag(forward - 2 * centre + backward)
    diagonal_diffs = (
        values[2 * num_params + 1 :].reshape(2, -1).sum(axis=0) - 2 * centre
    )
    for (i, j), diagonal_diff in zip(
        combinations(range(num_params), 2), diagonal_diffs, strict=True
    ):
        hessian[i, j] = hessian[j, i] = (
            diagonal_diff - hessian[i, i] - hessian[j, j]
        ) / 2
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / FINITE_DIFF_STEP**2)
    eigenbasis_step = (
        eigenvectors.T
        @ (forward - backward)
        / (2 * FINITE_DIFF_STEP)
        / np.maximum(np.abs(eigenvalues), 1e-7)
    )
    return eigenvectors @ np.clip(eigenbasis_step, -2, 2)


def maximize(objective: Objective, start: np.ndarray) -> np.ndarray:
    """Maximize ``objective`` using Newton's method with finite differences, calling it once per iteration."""
    axis_offsets = FINITE_DIFF_STEP * np.eye(len(start))
    diagonal_offsets = np.array(
        [first + second for first, second in combinations(axis_offsets, 2)]
    )
    stencil = np.vstack(
        [
            np.zeros_like(start),
            axis_offsets,
            -axis_offsets,
            diagonal_offsets,
            -diagonal_offsets,
        ]
    )
    point, values = start, objective(start + stencil)
    for _ in range(MAX_ITERATIONS):
        trial_points = np.clip(
            point + np.outer(STEP_SCALES, _newton_step(values, len(start))),
            -LOG_BOUND,
            LOG_BOUND,
        )
        trial_values = objective(
            (trial_points[:, None] + stencil).reshape(-1, len(start))
        ).reshape(len(trial_points), -1)
        best_index = trial_values[:, 0].argmax()
        improvement = trial_values[best_index, 0] - values[0]
        if improvement > 0:
            point = trial_points[best_index]
            values = trial_values[best_index]
        if improvement < MIN_IMPROVEMENT:
            return point
    raise RuntimeError(f"The fit did not settle within {MAX_ITERATIONS} steps")


def fit_parameters(histories_df: DataFrame) -> dict[str, float]:
    """Fit the population-level BG/NBD parameters by maximum likelihood."""
    days_per_repeat = histories_df.selectExpr(
        "sum(age_days) / (sum(repeats) + 1)"
    ).collect()[0][0]
    if days_per_repeat is None:
        return dict.fromkeys(PARAMETERS, 1.0)
    objective = build_log_likelihood_objective(histories_df)
    best_log_params = maximize(objective, np.log([1.0, days_per_repeat, 1.0, 3.0]))
    r, alpha, a, b = np.exp(best_log_params)
    if a / (a + b) < NO_DROPOUT_THRESHOLD:
        # Without dropout the likelihood is flat in a and b, which can hide an optimum where a few customers churn immediately.
        local_optima = np.array(
            [best_log_params, maximize(objective, np.log([r, alpha, 0.001, 0.01]))]
        )
        best_log_params = local_optima[objective(local_optima).argmax()]
    return dict(zip(PARAMETERS, np.exp(best_log_params).tolist(), strict=True))


def repeat_buying(sales_df: DataFrame) -> DataFrame:
    """Return each customer's history, the fitted parameters and the probability of being active (``p_alive``)."""
    histories_df = build_purchase_histories(sales_df)
    fitted_df = histories_df.withColumns(
        {name: lit(value) for name, value in fit_parameters(histories_df).items()}
    )
    return fitted_df.selectExpr(
        "*", f"if(repeats > 0, 1 / (1 + exp({_LOG_ODDS_CHURNED})), 1) AS p_alive"
    )
