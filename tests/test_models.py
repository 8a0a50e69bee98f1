"""Test the models against reference NumPy fits or by their accuracy on held-out bars."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from tests import plain_series as plain
from tests.conftest import FORCE_SPLIT_CONF
from tests.support import (
    UTC,
    assert_rows_equal,
    make_bar,
    group_rows,
    read_rows,
    collect_rows,
    run_sql,
    to_dataframe,
    write_tables,
)
from wickflow.models import recurrent, sentiment
from wickflow.models.candle_shapes import SHAPE_FEATURES, candle_shapes, cluster_shapes
from wickflow.plans import models
from wickflow.plans.models import TEST_FROM
from wickflow.session import session_settings
from wickflow.sources.inputs import read_input


@pytest.fixture
def series(data_dir):
    return group_rows(
        plain.latest_bars(read_rows(data_dir, "bar_history")), "symbol", "bar_time"
    )


def fit_ridge(features, targets):
    """Return the ridge intercept and weights, solved by least squares with one extra row per penalised weight."""
    feature_means = features.mean(axis=0)
    num_features = features.shape[1]
    augmented = np.vstack([features - feature_means, np.eye(num_features)])
    weights = np.linalg.lstsq(
        augmented, np.append(targets - targets.mean(), np.zeros(num_features))
    )[0]
    return targets.mean() - feature_means @ weights, weights


def test_volume_smoothing(spark, data_dir, series):
    alphas, expected = np.arange(1, 101) / 100, []
    for (symbol,), bars in series.items():
        level = np.full(100, bars[0]["volume"])
        mse = np.zeros(100)
        for bar in bars[1:]:
            mse += (bar["volume"] - level) ** 2 / (len(bars) - 1)
            level = alphas * bar["volume"] + (1 - alphas) * level
        best = mse.argmin()
        expected.append(
            dict(
                symbol=symbol,
                bar_count=len(bars),
                alpha=alphas[best],
                mse=mse[best],
                next_volume=level[best],
            )
        )
    assert_rows_equal(
        models.fit_volume_smoothing(spark, data_dir),
        [row for row in expected if row["bar_count"] > 10],
        "symbol",
    )


def test_pooled_returns(spark, data_dir, series):
    examples = []
    for bars in series.values():
        returns = [
            1e4 * (curr["close"] / prev["close"] - 1) if prev["close"] > 0 else None
            for prev, curr in zip(bars, bars[1:])
        ]
        for index in range(4, len(bars)):
            if None not in (values := returns[index - 4 : index][::-1]):
                examples.append({**bars[index], "values": values})
    expected = []
    for (market,), rows in group_rows(examples, "market").items():
        values = np.array([row["values"] for row in rows])
        train_mask = np.array([row["bar_time"] < TEST_FROM for row in rows])
        train, test = values[train_mask], values[~train_mask]
        if len(train) >= 30:
            intercept, weights = fit_ridge(train[:, 1:], train[:, 0])
            errors = dict(
                test_mse=test[:, 0] - intercept - test[:, 1:] @ weights,
                baseline_mse=test[:, 0],
            )
            row = dict(
                zip(("w1", "w2", "w3"), weights),
                market=market,
                train_count=len(train),
                test_count=len(test),
                intercept=intercept,
            )
            expected.append(
                row
                | {
                    name: np.mean(error**2) if len(test) else None
                    for name, error in errors.items()
                }
            )
    assert_rows_equal(models.pooled_return_model(spark, data_dir), expected, "market")


def test_seasonal_forecast(spark, data_dir, series):
    def build_design_matrix(times):
        days = np.array([time.timestamp() / 86_400 for time in times])
        return np.column_stack(
            [
                days,
                *(
                    basis(2 * np.pi * k * days)
                    for k in (1, 2, 3, 4)
                    for basis in (np.sin, np.cos)
                ),
            ]
        )

    expected = []
    for (symbol,), bars in series.items():
        candles = plain.candles(bars, 1)
        if len(candles) >= 30:
            intercept, weights = fit_ridge(
                build_design_matrix(row["bucket_start"] for row in candles),
                np.array([row["close"] for row in candles]),
            )
            hours = [
                candles[-1]["bucket_start"].replace(minute=0)
                + dt.timedelta(hours=horizon)
                for horizon in range(1, 25)
            ]
            for hour, close in zip(
                hours, intercept + build_design_matrix(hours) @ weights
            ):
                expected.append(
                    dict(
                        symbol=symbol,
                        forecast_time=hour,
                        forecast_close=close,
                        point_count=len(candles),
                    )
                )
    assert_rows_equal(
        models.seasonal_price_forecast(spark, data_dir),
        expected,
        "symbol forecast_time",
    )


def test_shape_clusters_have_lower_sse_than_trend_classes(spark, data_dir, series):
    points, classes = [], []
    for row in plain.signals([bar for bars in series.values() for bar in bars]):
        shadows = [row["details"].get(feature, -1) for feature in SHAPE_FEATURES[1:]]
        price_range = row["high"] - row["low"]
        if price_range > 0 and min(shadows) >= 0:
            points.append(
                np.array([row["close"] - row["open"], *shadows]) / price_range
            )
            classes.append(row["direction"])
    points, classes = np.array(points), np.array(classes)

    clusters = collect_rows(
        models.cluster_candle_shapes(spark, data_dir).orderBy("cluster_no")
    )
    assert [row["cluster_no"] for row in clusters] == list(range(1, 9))
    centroids = np.array(
        [[row[feature] for feature in SHAPE_FEATURES] for row in clusters]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for i, row in enumerate(clusters):
        members = points[squared_distances.argmin(axis=1) == i]
        assert row["bar_count"] == len(members) > 0
        assert np.linalg.norm(members.mean(axis=0) - centroids[i]) <= 0.01
    baseline_sse = sum(
        points[classes == label].var(axis=0).sum() * (classes == label).sum()
        for label in set(classes)
    )
    assert squared_distances.min(axis=1).sum() <= 0.7 * baseline_sse


@pytest.mark.parametrize("distinct", [0, 1, 3, 12])
def test_clustering_separates_nearly_identical_shapes(spark, distinct):
    bars = [make_bar(i, high=101 + 1e-5 * (i % distinct)) for i in range(3 * distinct)]
    clusters = collect_rows(cluster_shapes(to_dataframe(spark, bars)))
    assert len(clusters) == min(distinct, 8)
    assert sum(row["bar_count"] for row in clusters) == len(bars)


def test_clustering_converges_when_shapes_differ_only_by_float_error(spark):
    prices = [2.1 ** (i % 9) for i in range(900)]
    bars = [
        make_bar(i, price, high=price + 0.1, low=price - 0.2)
        for i, price in enumerate(prices)
    ]
    history = to_dataframe(spark, bars)
    assert (
        cluster_shapes(history).count()
        == min(candle_shapes(history).distinct().count(), 8)
        > 1
    )


def expected_risk_labels(data_dir):
    signals_by_symbol = group_rows(
        run_sql(data_dir, "anomaly_signals"), "symbol", "bar_time"
    ).values()
    return [
        {
            **row,
            "next_time": next_row["bar_time"],
            "next_is_anomaly": next_row["direction"] == "ANOMALY",
        }
        for rows in signals_by_symbol
        for row, next_row in zip(rows[10:], rows[11:])
    ]


def test_risk_covers_every_held_out_example(spark, data_dir):
    result = models.anomaly_risk_model(spark, data_dir)
    assert_rows_equal(
        result.drop("risk"),
        [row for row in expected_risk_labels(data_dir) if row["bar_time"] >= TEST_FROM],
        "symbol bar_time",
    )
    assert all(0 < row["risk"] < 1 for row in collect_rows(result))


def test_risk_has_lower_log_loss_than_base_rate(spark, large_sample_dir):
    base_rate = np.mean(
        [
            row["next_is_anomaly"]
            for row in expected_risk_labels(large_sample_dir)
            if row["next_time"] < TEST_FROM
        ]
    )
    result = models.anomaly_risk_model(spark, large_sample_dir).toArrow()

    def log_loss(risk):
        return -np.log(
            np.where(result["next_is_anomaly"].to_numpy(), risk, 1 - risk)
        ).mean()

    assert log_loss(result["risk"].to_numpy()) <= 0.99 * log_loss(base_rate)


def test_fraud_scores_cover_every_held_out_bar(spark, data_dir, series):
    reviews = sorted(
        read_rows(data_dir, "bar_reviews"), key=lambda row: row["review_id"]
    )
    labels = {
        (row["symbol"], row["bar_time"]): row["is_fraud"]
        for row in reviews
        if row["is_fraud"] is not None
    }
    held_out = [
        bar for bars in series.values() for bar in bars if bar["bar_time"] >= TEST_FROM
    ]
    result = models.fraud_score_model(spark, data_dir)
    expected = [
        {**bar, "is_fraud": labels.get((bar["symbol"], bar["bar_time"]))}
        for bar in held_out
    ]
    assert_rows_equal(result.drop("fraud_score"), expected, "symbol bar_time")
    assert all(0 <= row["fraud_score"] <= 1 for row in collect_rows(result))


def test_fraud_scores_have_higher_auc_than_anomaly_confidence(spark, large_sample_dir):
    labelled = collect_rows(
        models.fraud_score_model(spark, large_sample_dir).dropna(subset="is_fraud")
    )
    confidence = {
        (row["symbol"], row["bar_time"]): row["confidence"]
        for row in run_sql(large_sample_dir, "anomaly_signals")
    }
    is_fraud = np.array([row["is_fraud"] for row in labelled])

    def roc_auc(scores):
        return (
            np.sign(np.subtract.outer(scores[is_fraud], scores[~is_fraud])).mean() + 1
        ) / 2

    baseline_auc = roc_auc(
        np.array([confidence[row["symbol"], row["bar_time"]] for row in labelled])
    )
    assert roc_auc(np.array([row["fraud_score"] for row in labelled])) > max(
        0.5, baseline_auc
    )


@pytest.mark.parametrize(
    "query",
    [models.anomaly_risk_model, models.fraud_score_model],
    ids=["risk", "fraud"],
)
def test_no_leakage_from_future_bars_or_held_out_reviews(
    spark, odd_dir, tmp_path, query
):
    cutoff = dt.datetime(2026, 2, 1, 0, 15, tzinfo=UTC)
    history = [
        row
        for row in read_rows(odd_dir, "bar_history")
        if row["bar_time"] and row["bar_time"] <= cutoff
    ]
    reviews = [
        row for row in read_rows(odd_dir, "bar_reviews") if row["bar_time"] < TEST_FROM
    ]
    truncated_scores = collect_rows(
        query(
            spark, write_tables(tmp_path, bar_history=history, bar_reviews=reviews)
        ).drop("is_fraud")
    )
    scored_keys = {(row["symbol"], row["bar_time"]) for row in truncated_scores}
    full_scores = [
        row
        for row in collect_rows(query(spark, odd_dir))
        if (row["symbol"], row["bar_time"]) in scored_keys
    ]
    assert truncated_scores
    assert_rows_equal(truncated_scores, full_scores, "symbol bar_time")


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, recurrent.initial_weights().shape)
    sequences = rng.normal(size=(5, 9))
    sequences[0, :4] = np.nan

    def loss(perturbation):
        return recurrent.loss_and_gradient(weights + perturbation, sequences)[0]

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    assert recurrent.loss_and_gradient(weights, sequences)[1] == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_network_forecasts_periodic_series(spark, routes):
    def sine_close(phase, i):
        return 100 + math.sin(phase + i * 0.9)

    bars = [
        make_bar(i, sine_close(phase, i), symbol=str(phase), bar_id=1000 * phase + i)
        for phase in range(40)
        for i in range(800)
    ]
    history = to_dataframe(spark, bars)
    rows = collect_rows(recurrent.forecast(history, recurrent.train(history)))
    targets = np.array(
        [sine_close(int(row["symbol"]), 799 + row["bars_ahead"]) for row in rows]
    )
    mae = {
        name: np.abs([row[name] for row in rows] - targets).mean()
        for name in ("forecast_close", "last_close")
    }
    assert mae["forecast_close"] < 0.25 * mae["last_close"]


def test_network_forecasts_every_symbol(spark, data_dir, series):
    result = models.sequence_price_forecast(spark, data_dir)
    expected = [
        dict(
            symbol=symbol,
            last_time=bars[-1]["bar_time"],
            last_close=bars[-1]["close"],
            bars_ahead=horizon,
        )
        for (symbol,), bars in series.items()
        for horizon in range(1, 6)
    ]
    assert_rows_equal(result.drop("forecast_close"), expected, "symbol bars_ahead")
    assert all(math.isfinite(row["forecast_close"]) for row in collect_rows(result))


def test_network_weights_are_independent_of_partitioning_and_round_trip_exactly(
    spark, sample_dir, tmp_path
):
    history = read_input(spark, sample_dir, "bar_history")
    recurrent.save(spark, recurrent.train(history, epochs=2), f"{tmp_path}/model")
    with session_settings(
        spark, {**FORCE_SPLIT_CONF, "spark.sql.shuffle.partitions": "7"}
    ):
        assert (
            recurrent.train(history, epochs=2).tolist()
            == recurrent.load(spark, f"{tmp_path}/model").tolist()
        )


def test_network_held_out_error_is_comparable_to_last_close_baseline(spark, sample_dir):
    series = group_rows(
        plain.latest_bars(read_rows(sample_dir, "bar_history")), "symbol", "bar_time"
    )
    history = to_dataframe(
        spark, [row for bars in series.values() for row in bars[:-5]]
    )
    rows = collect_rows(recurrent.forecast(history, recurrent.train(history)))
    targets = np.array(
        [series[row["symbol"],][row["bars_ahead"] - 6]["close"] for row in rows]
    )
    mape = {
        name: np.abs([row[name] for row in rows] / targets - 1).mean()
        for name in ("forecast_close", "last_close")
    }
    # The sample prices are close to a random walk, so no forecast can beat the last-close baseline by much.
    assert mape["forecast_close"] < 1.02 * mape["last_close"]


def test_ngram_sentiment(spark, data_dir, series):
    def extract_bigrams(tokens):
        return list(zip(range(len(tokens), 0, -1), ["", *tokens], tokens))

    tokens_by_symbol = {}
    counts_by_label = {label: Counter() for label in sentiment.SENTIMENT_LABELS}
    for (symbol,), bars in series.items():
        tokens = []
        for trend, *other_signals in group_rows(
            plain.signals(bars), "bar_time"
        ).values():
            volume_level = (
                "heavy"
                if other_signals
                and other_signals[0]["details"]["volume_ratio"] > 1 + 1e-9
                else "light"
            )
            bigrams = extract_bigrams(tokens)
            counts_by_label[trend["direction"].split("_")[-1]].update(
                [*bigrams, *(bigram[:2] for bigram in bigrams), bool(bigrams)]
            )
            tokens = tokens_by_symbol[symbol] = [
                *tokens[-19:],
                f"{volume_level} {trend['direction'].lower().replace('_', ' ')}",
            ]
    expected = []
    for symbol, tokens in tokens_by_symbol.items():
        scores = {
            label: (counts[True] + 1)
            * math.prod(
                (counts[bigram] + 1) / (counts[bigram[:2]] + 10)
                for bigram in extract_bigrams(tokens)
            )
            for label, counts in counts_by_label.items()
        }
        confidence, direction = max(
            (score / sum(scores.values()), label) for label, score in scores.items()
        )
        signal = dict(
            signal_type="sentiment",
            direction=direction,
            confidence=confidence,
            predicted_price=None,
        )
        expected.append(
            {
                **series[symbol,][-1],
                **signal,
                "details": {"model": "story_bigrams", "story": tokens},
            }
        )
    assert_rows_equal(models.sentiment_signals(spark, data_dir), expected, "symbol")


def test_llm_classifier_parses_responses(spark):
    # These model responses are made up for the test.
    responses = {
        "AAA": "Bullish, 0.8.",
        "BBB": "I would say BEARISH: 1",
        "CCC": "No idea.",
        "DDD": "NEUTRAL 15",
    }

    def fake_llm(prompts):
        assert all("light neutral, light neutral." in prompt for prompt in prompts)
        return [
            response
            for prompt in prompts
            for symbol, response in responses.items()
            if symbol in prompt
        ]

    history = to_dataframe(
        spark,
        [
            make_bar(i, symbol=symbol)
            for i, symbol in enumerate([*responses, *responses])
        ],
    )
    rows = collect_rows(
        sentiment.sentiment_signals(
            history, sentiment.make_llm_classifier(fake_llm, "test")
        )
    )
    predictions = {row["symbol"]: (row["direction"], row["confidence"]) for row in rows}
    assert predictions == {
        "AAA": ("BULLISH", 0.8),
        "BBB": ("BEARISH", 1),
        "CCC": ("NO_OPINION", 0),
        "DDD": ("NO_OPINION", 0),
    }
