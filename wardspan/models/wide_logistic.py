"""Ridge logistic regression with hundreds of sparse indicators and a few numeric terms.

That many aggregates are too wide for Spark's code generation, so each task computes a partial
information matrix with matrix products, and Spark sums the partial results element-wise.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardspan.models.logistic import aggregate_binomial_cells
from wardspan.models.newton import (
    Derivatives,
    array_literal,
    linear_predictor,
    maximize,
)
from wardspan.sources.scratch import working_copy


def fitted_probability(
    df: DataFrame,
    terms: Sequence[str],
    indicators: str,
    n_indicators: int,
    outcome: str,
) -> Column:
    """Fit a model of ``outcome`` and return its predicted probability as a column of ``df``.

    ``outcome`` must not be constant. The array column ``indicators`` holds the zero-based indices
    of a row's active indicators. The ridge penalty on the log likelihood is half the sum of squared
    coefficients, excluding the intercept.
    """
    n_dense = 1 + len(terms)
    ridge = np.arange(n_dense + n_indicators).clip(max=1).astype(float)
    with working_copy(
        aggregate_binomial_cells(df, [*terms, indicators], outcome)
    ) as cells:
        design = cells.selectExpr(
            indicators, "trials", "events", "1D AS intercept", *terms
        )
        fit = maximize(
            lambda coefs: _compute_derivatives(design, coefs[0]),
            np.zeros((1, len(ridge))),
            ridge,
        )
    dense_coefs, sparse_coefs = np.hsplit(fit.coefficients, [n_dense])
    sparse_sum = f"aggregate({indicators}, 0D, (total, at) -> total + {array_literal(sparse_coefs)}[at])"
    return expr(
        f"1 / (1 + exp(-({linear_predictor(['1', *terms], dense_coefs, '0')} + {sparse_sum})))"
    )


def _compute_derivatives(design: DataFrame, coefficients: np.ndarray) -> Derivatives:
    n_coefs = len(coefficients)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 + n_coefs + n_coefs**2)
        for batch in batches:
            indicators, (trials, events, *terms) = batch[0], map(
                np.asarray, batch.columns[1:]
            )
            x = np.zeros((len(batch), n_coefs))
            x[:, : len(terms)] = np.column_stack(terms)
            row_indices = np.repeat(np.arange(len(batch)), indicators.value_lengths())
            x[row_indices, len(terms) + indicators.flatten().to_numpy()] = 1
            eta = x @ coefficients
            log_p = -np.logaddexp(0, -eta)
            log_q = -np.logaddexp(0, eta)
            log_likelihood = events @ log_p + (trials - events) @ log_q
            gradient = (events - trials * np.exp(log_p)) @ x
            information = x.T * (trials * np.exp(log_p + log_q)) @ x
            totals += np.concatenate([[log_likelihood], gradient, information.ravel()])
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})

    cells = (
        design.mapInArrow(aggregate_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = cells.toArrow().sort_by("cell")[1].to_numpy()
    value, gradient, information = np.split(totals, [1, 1 + n_coefs])
    return Derivatives(value, gradient[None], information.reshape(1, n_coefs, n_coefs))
