"""A per-symbol linear trend with daily seasonality, fitted to minute closes by ridge regression.

Each chunk of a series is aggregated to its means and scatter matrix, which can be merged exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickflow.functions.times import DAY, HOUR, MINUTE
from wickflow.operators.resample import candle_series


def _build_design_matrix(micros: np.ndarray, harmonics: int) -> np.ndarray:
    """Build one row of regressors per timestamp: days since the Unix epoch, then time-of-day Fourier terms."""
    angles = 2 * np.pi * np.outer(micros % DAY / DAY, np.arange(1, harmonics + 1))
    return np.column_stack([micros / DAY, np.sin(angles), np.cos(angles)])


def seasonal_forecast(
    history: DataFrame,
    hours: int = 24,
    harmonics: int = 4,
    penalty: float = 1.0,
    min_points: int = 30,
) -> DataFrame:
    """Forecast each symbol's close at the next ``hours`` whole UTC hours after its last minute candle."""

    def summarise_chunk(points: pa.Table) -> pa.Table:
        micros = points["micros"].to_numpy()
        values = np.column_stack(
            [_build_design_matrix(micros, harmonics), points["close"].to_numpy()]
        )
        means = values.mean(axis=0)
        centred = values - means
        summary = {
            "count": len(micros),
            "last": micros.max(),
            "means": means,
            "scatter": (centred.T @ centred).ravel(),
        }
        return pa.Table.from_pylist(
            [{"symbol": points["symbol"][0].as_py(), **summary}]
        )

    def fit_and_forecast(chunks: pa.Table) -> pa.Table:
        counts = chunks["count"].to_numpy()
        chunk_means = np.stack(chunks["means"].to_numpy())
        means = np.average(chunk_means, axis=0, weights=counts)
        deviations = chunk_means - means
        scatter = (
            chunks["scatter"].to_numpy().sum().reshape(len(means), -1)
            + (deviations.T * counts) @ deviations
        )
        coefficients = np.linalg.solve(
            scatter[:-1, :-1] + penalty * np.eye(len(means) - 1), scatter[:-1, -1]
        )
        micros = (
            chunks["last"].to_numpy().max() // HOUR + np.arange(1, hours + 1)
        ) * HOUR
        return pa.table(
            {
                "symbol": pa.repeat(chunks["symbol"][0], hours),
                "micros": micros,
                "forecast_close": means[-1]
                + (_build_design_matrix(micros, harmonics) - means[:-1]) @ coefficients,
                "point_count": np.full(hours, counts.sum()),
            }
        )

    series = candle_series(history, MINUTE)
    return (
        series.rows.select(
            *series.chunk_key, F.unix_micros("bucket_start").alias("micros"), "close"
        )
        .groupBy(*series.chunk_key)
        .applyInArrow(
            summarise_chunk,
            "symbol string, count long, last long, means array<double>, scatter array<double>",
        )
        .groupBy("symbol")
        .applyInArrow(
            fit_and_forecast,
            "symbol string, micros long, forecast_close double, point_count long",
        )
        .where(F.col("point_count") >= min_points)
        .select(
            "symbol",
            F.timestamp_micros("micros").alias("forecast_time"),
            "forecast_close",
            "point_count",
        )
    )
