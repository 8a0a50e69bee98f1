"""Per-market ridge regression that predicts a bar's return from its lagged returns.

Means and covariances determine both the fit and its test error, so a single pass over the bars is enough.
"""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickflow.functions.numbers import all_of, simple_return
from wickflow.operators.bars import bar_series

LAGS = 3
_BASIS_POINTS = 10_000

_WEIGHT_COLUMNS = tuple(f"w{lag}" for lag in range(1, LAGS + 1))
_RESULT_TYPES = {
    "market": "string",
    **dict.fromkeys(("train_count", "test_count"), "long"),
    **dict.fromkeys(
        ("intercept", *_WEIGHT_COLUMNS, "test_mse", "baseline_mse"), "double"
    ),
}


def pooled_return_model(
    history: DataFrame,
    test_from: dt.datetime,
    min_examples: int = 30,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit each market on bars before ``test_from`` and evaluate on the rest against a zero-return baseline.

    Returns are in basis points, and ``w1`` is the weight of the most recent lag. The intercept is not penalised.
    """

    def fit_group(moments: pd.DataFrame) -> pd.DataFrame:
        splits = {row["trains"]: row for row in moments.to_dict("records")}
        has_enough_examples = True in splits and splits[True]["count"] >= min_examples
        results = (
            [_fit_market(splits[True], splits.get(False), penalty)]
            if has_enough_examples
            else []
        )
        return pd.DataFrame(results, columns=list(_RESULT_TYPES))

    series = bar_series(history, before=LAGS + 1)
    closes = [F.col("close"), *(series.lag("close", lag) for lag in range(1, LAGS + 2))]
    returns = {
        f"r{lag}": _BASIS_POINTS * simple_return(closes[lag + 1], closes[lag])
        for lag in range(LAGS + 1)
    }
    covariances = (
        F.covar_pop(*pair)
        for pair in itertools.combinations_with_replacement(returns, 2)
    )
    return (
        series.with_columns(**returns)
        .frame()
        .where(all_of(map(F.isnotnull, returns)))
        .groupBy("market", (F.col("bar_time") < test_from).alias("trains"))
        .agg(
            F.count("*").alias("count"),
            F.array(*map(F.avg, returns)).alias("means"),
            F.array(*covariances).alias("covariances"),
        )
        .groupBy("market")
        .applyInPandas(fit_group, ", ".join(map(" ".join, _RESULT_TYPES.items())))
    )


def _unpack_moments(moments: dict) -> tuple[np.ndarray, np.ndarray]:
    covariances = np.zeros((LAGS + 1, LAGS + 1))
    covariances[np.triu_indices(LAGS + 1)] = moments["covariances"]
    return np.array(moments["means"]), covariances + np.triu(covariances, 1).T


def _fit_market(train: dict, test: dict | None, penalty: float) -> dict:
    means, covariances = _unpack_moments(train)
    ridge = penalty / train["count"] * np.eye(LAGS)
    weights = np.linalg.solve(covariances[1:, 1:] + ridge, covariances[1:, 0])
    intercept = means[0] - weights @ means[1:]
    row = {
        "market": train["market"],
        "train_count": train["count"],
        "test_count": 0,
        "intercept": intercept,
    }
    row.update(zip(_WEIGHT_COLUMNS, weights))
    if test:
        means, covariances = _unpack_moments(test)
        residual_coefs = np.append(1.0, -weights)
        row["test_count"] = test["count"]
        row["test_mse"] = (
            residual_coefs @ covariances @ residual_coefs
            + (residual_coefs @ means - intercept) ** 2
        )
        row["baseline_mse"] = covariances[0, 0] + means[0] ** 2
    return row
