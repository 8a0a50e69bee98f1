"""A small RNN that forecasts close prices, shared by all symbols and trained on all bars.

Inputs are returns scaled by each symbol's recent mean absolute return. Spark splits the series into
short sequences and hashes them into shards. In every epoch each shard trains its own model replica,
and the replicas' weights are averaged (McDonald et al., 2010). Sequences and shards are determined
by the bars alone, so the weights do not depend on the cluster or on how the series are partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow.functions.numbers import clamp, ratio_or_zero, simple_return
from wickflow.functions.times import floor_divide
from wickflow.operators.bars import bar_series, latest_bars_per_symbol
from wickflow.operators.series import SUM, Series
from wickflow.workspace import Scratch

SEQUENCE_LENGTH = 32
HIDDEN_UNITS = 12

_SCALE_BARS = 20
_MAX_MOVE = 5.0
_SEQUENCES_PER_SHARD = 4_096
_SEQUENCES_PER_STEP = 64
_LEARNING_RATE = 0.01


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return views of the input weights, bias, output weights and recurrent matrix."""
    rows = weights.reshape(-1, HIDDEN_UNITS)
    return rows[0], rows[1], rows[2], rows[3:]


def initial_weights() -> np.ndarray:
    """Return random weights with a zeroed output layer, so the untrained network predicts zero returns."""
    weights = np.random.default_rng(0).normal(
        0, 0.6 / np.sqrt(HIDDEN_UNITS), (HIDDEN_UNITS + 3) * HIDDEN_UNITS
    )
    _unpack_weights(weights)[2][:] = 0
    return weights


def _update_hidden_state(
    weights: np.ndarray, state: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Advance each hidden state by one time step. A NaN input is left padding and resets the state."""
    w_input, bias, _, w_recurrent = _unpack_weights(weights)
    return np.nan_to_num(
        np.tanh(np.outer(inputs, w_input) + state @ w_recurrent + bias)
    )


def _states(weights: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    states = [np.zeros((len(sequences), HIDDEN_UNITS))]
    for inputs in sequences.T:
        states.append(_update_hidden_state(weights, states[-1], inputs))
    return np.stack(states)


def loss_and_gradient(
    weights: np.ndarray, sequences: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the one-step-ahead mean squared error and its gradient by backpropagation through time."""
    _, _, w_output, w_recurrent = _unpack_weights(weights)
    mask = ~np.isnan(sequences.T[:-1])
    inputs = np.nan_to_num(sequences.T)
    states = _states(weights, sequences[:, :-1])
    errors = mask * (states[1:] @ w_output - inputs[1:])
    d_predictions = 2 * errors / max(mask.sum(), 1)

    gradient = np.zeros_like(weights)
    d_w_input, d_bias, d_w_output, d_w_recurrent = _unpack_weights(gradient)
    delta = np.zeros_like(states[0])
    for t in reversed(range(len(errors))):
        state = states[t + 1]
        delta = (
            mask[t][:, None]
            * (1 - state**2)
            * (np.outer(d_predictions[t], w_output) + delta @ w_recurrent.T)
        )
        d_w_output += d_predictions[t] @ state
        d_w_input += inputs[t] @ delta
        d_bias += delta.sum(axis=0)
        d_w_recurrent += states[t].T @ delta
    return (d_predictions * errors).sum() / 2, gradient


def _run_adam_epoch(weights: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    m = v = np.zeros_like(weights)
    for step, start in enumerate(range(0, len(sequences), _SEQUENCES_PER_STEP), 1):
        _, gradient = loss_and_gradient(
            weights, sequences[start : start + _SEQUENCES_PER_STEP]
        )
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        weights = weights - _LEARNING_RATE * (m / (1 - 0.9**step)) / (
            np.sqrt(v / (1 - 0.999**step)) + 1e-8
        )
    return weights


def _to_sequence_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(batch["moves"].to_numpy(zero_copy_only=False))


def _with_scaled_returns(series: Series) -> Series:
    """Add ``scale``, the rolling mean absolute return, and ``move``, the return divided by the previous scale."""
    returns = series.with_columns(
        gain=simple_return(series.lag("close"), F.col("close"))
    )
    scale_window = series.preceding(_SCALE_BARS - 1, include_current=True)
    with_scale = returns.with_columns(scale=F.avg(F.abs("gain")).over(scale_window))
    scaled_return = ratio_or_zero(F.coalesce("gain", F.lit(0.0)), series.lag("scale"))
    return with_scale.with_columns(move=clamp(scaled_return, -_MAX_MOVE, _MAX_MOVE))


def _collect_padded_sequence() -> Column:
    """Aggregate a group of at most ``SEQUENCE_LENGTH`` scaled returns into a time-ordered, left-padded array."""
    padding = F.array_repeat(
        F.lit(float("nan")), SEQUENCE_LENGTH - F.count("*").cast("int")
    )
    return F.concat(
        padding, F.sort_array(F.collect_list(F.struct("bar_time", "move")))["move"]
    ).alias("moves")


def train(history: DataFrame, epochs: int = 6) -> np.ndarray:
    """Fit the network to all current bars and return its weights."""
    series = _with_scaled_returns(bar_series(history, before=_SCALE_BARS + 1))
    numbered = series.keep_columns("move").running(bar_no=(SUM, F.lit(1))).frame()
    grouped = numbered.groupBy(
        "symbol", floor_divide(F.col("bar_no") - 1, SEQUENCE_LENGTH)
    )
    shuffle_key = F.xxhash64("symbol", F.min("bar_time")).alias("place")
    weights = initial_weights()

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_weights = _run_adam_epoch(
            weights, _to_sequence_matrix(shard.sort_by("place"))
        )
        return pa.table(
            {
                "number": np.arange(len(shard_weights)),
                "total": shard_weights * len(shard),
            }
        )

    with Scratch() as scratch:
        sequences = scratch.table(
            grouped.agg(shuffle_key, _collect_padded_sequence()).select(
                "place", "moves"
            ),
            "sequences",
        )
        sequence_count = sequences.count()
        shards = sequences.groupBy(
            F.pmod("place", F.lit(sequence_count // _SEQUENCES_PER_SHARD + 1))
        )
        # Sum as decimals because, unlike with doubles, the result does not depend on row order.
        exact_sum = F.sum(F.col("total").cast("decimal(38, 16)"))
        for _ in range(epochs if sequence_count else 0):
            totals = (
                shards.applyInArrow(train_shard, "number long, total double")
                .groupBy("number")
                .agg(exact_sum)
            )
            weights = (
                np.array([float(total) for _, total in sorted(totals.collect())])
                / sequence_count
            )
    return weights


def save(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Write the weights to a new single-row Parquet table."""
    spark.range(1, numPartitions=1).select(
        F.lit(weights).alias("weights")
    ).write.parquet(path)


def load(spark: SparkSession, path: str) -> np.ndarray:
    """Read the weights written by :func:`save`."""
    return np.array(spark.read.parquet(path).first()["weights"])


def forecast(history: DataFrame, weights: np.ndarray, steps: int = 5) -> DataFrame:
    """Forecast each symbol's next ``steps`` closes, feeding each predicted return back in as the next input."""
    lookback = SEQUENCE_LENGTH + _SCALE_BARS + 1
    series = _with_scaled_returns(
        Series.short(
            latest_bars_per_symbol(history, lookback), ["symbol"], "bar_time", lookback
        )
    )
    recent_bars = series.with_columns(
        is_older=series.lead("bar_time", SEQUENCE_LENGTH).isNotNull()
    ).frame()
    latest_sequences = (
        recent_bars.where(~F.col("is_older"))
        .groupBy("symbol")
        .agg(
            F.max("bar_time").alias("last_time"),
            F.max_by("close", "bar_time").alias("last_close"),
            F.coalesce(F.max_by("scale", "bar_time"), F.lit(0.0)).alias("scale"),
            _collect_padded_sequence(),
        )
    )

    def forecast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = _states(weights, _to_sequence_matrix(batch))[-1]
            close = batch["last_close"].to_numpy()
            for step in range(1, steps + 1):
                pred = state @ _unpack_weights(weights)[2]
                state = _update_hidden_state(weights, state, pred)
                close = close * (1 + pred * batch["scale"].to_numpy())
                passthrough = {
                    name: batch[name] for name in ("symbol", "last_time", "last_close")
                }
                yield pa.record_batch(
                    {
                        **passthrough,
                        "bars_ahead": np.full(len(batch), step, np.int32),
                        "forecast_close": close,
                    }
                )

    return latest_sequences.mapInArrow(
        forecast_batches,
        "symbol string, last_time timestamp, last_close double, bars_ahead int, forecast_close double",
    )
