"""Sentiment signals from classifying each symbol's recent bars with a language model.

Each bar is encoded as a phrase, such as ``heavy strong bullish``, and a symbol's latest phrases form
its summary (the ``story`` column). A classifier maps summaries to sentiment labels.
:func:`make_llm_classifier` prompts any text model supplied by the caller. :func:`fit_ngram_classifier`
needs no external service: it fits a bigram language model to the summaries preceding each candle
class, using only the stored bars.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.operators.bars import bar_series, latest_bars_per_symbol
from wickflow.operators.detectors import (
    WINDOW_SIZE,
    AnomalyDetector,
    TrendDetector,
    exceeds,
)
from wickflow.operators.relational import last_n_per_group
from wickflow.operators.series import Series
from wickflow.operators.signals import SIGNAL_SOURCE_COLUMNS, score

SENTIMENT_LABELS = ("BEARISH", "BULLISH", "NEUTRAL")
NO_OPINION = "NO_OPINION"
SUMMARY_BARS = 20

# Adds ``direction``, ``confidence`` and ``model`` to a DataFrame with ``symbol`` and ``story`` columns.
SentimentClassifier = Callable[[DataFrame], DataFrame]

_TRENDS = (
    "strong bearish",
    "weak bearish",
    "neutral",
    "weak bullish",
    "strong bullish",
)
_PHRASES = [
    f"{volume_label} {trend}"
    for volume_label in ("light", "heavy")
    for trend in _TRENDS
]
_BIGRAM_COLUMNS = ["age", "previous", "current"]
_PROMPT = (
    "The latest price bars of %s, oldest first, were: %s. "
    "Answer with BULLISH, BEARISH or NEUTRAL, followed by your confidence from 0 to 1."
)
_RESPONSE_PATTERN = (
    r"(?i)\b(BULLISH|BEARISH|NEUTRAL)\b\W*?(0?\.\d+|0|1(?:\.0+)?)(?!\.?\d)"
)


def _with_phrases(series: Series) -> Series:
    """Add ``phrase``, one of ten combinations of volume level (above or below baseline) and trend class."""
    volume_label = F.when(
        exceeds(F.col("anomaly.details.volume_ratio"), 1), "heavy"
    ).otherwise("light")
    trend = F.lower(F.translate("trend.direction", "_", " "))
    return score(series, [TrendDetector(), AnomalyDetector()]).with_columns(
        phrase=F.concat_ws(" ", volume_label, trend)
    )


def build_bar_summaries(history: DataFrame) -> DataFrame:
    """Return each symbol's latest bar time and market, with its recent phrases in ``story``, oldest first."""
    lookback = SUMMARY_BARS + WINDOW_SIZE
    bars = _with_phrases(
        Series.short(
            latest_bars_per_symbol(history, lookback), ["symbol"], "bar_time", lookback
        )
    ).frame()
    return (
        last_n_per_group(bars, ["symbol"], "bar_time", count=SUMMARY_BARS)
        .groupBy("symbol")
        .agg(
            F.max("bar_time").alias("bar_time"),
            F.max_by("market", "bar_time").alias("market"),
            F.sort_array(F.collect_list(F.struct("bar_time", "phrase")))[
                "phrase"
            ].alias("story"),
        )
    )


def make_llm_classifier(
    generate: Callable[[list[str]], Sequence[str]], model: str
) -> SentimentClassifier:
    """Build a classifier that calls ``generate`` with batches of prompts on the executors and parses the responses."""

    def generate_responses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=list(generate(batch["text"].tolist())))

    def classify(summaries: DataFrame) -> DataFrame:
        prompts = summaries.withColumn(
            "text", F.format_string(_PROMPT, "symbol", F.array_join("story", ", "))
        )
        return prompts.mapInPandas(generate_responses, prompts.schema).withColumns(
            {
                "direction": F.nullif(
                    F.upper(F.regexp_extract("text", _RESPONSE_PATTERN, 1)), F.lit("")
                ),
                "confidence": F.regexp_extract("text", _RESPONSE_PATTERN, 2).try_cast(
                    "double"
                ),
                "model": F.lit(model),
            }
        )

    return classify


def fit_ngram_classifier(history: DataFrame) -> SentimentClassifier:
    """Fit a classifier that uses Bayes' rule to predict the most likely class of the candle after a summary.

    Each phrase's probability is conditioned on the previous phrase and its own lag, with add-one smoothing.
    """
    series = _with_phrases(bar_series(history, before=WINDOW_SIZE + SUMMARY_BARS))
    bars = series.with_columns(
        story=F.collect_list("phrase").over(series.preceding(SUMMARY_BARS))
    ).frame()
    count_exprs = (
        F.count_if(F.col("phrase").endswith(label.lower())).alias(label)
        for label in SENTIMENT_LABELS
    )
    counts = (
        bars.select("phrase", _explode_bigrams())
        .groupBy(*_BIGRAM_COLUMNS)
        .agg(*count_exprs)
        .toPandas()
        .set_index(_BIGRAM_COLUMNS)
    )

    # Ten phrases give 2,200 positional bigrams, which bounds the rows collected to the driver and broadcast.
    grid = pd.MultiIndex.from_product(
        [range(1, SUMMARY_BARS + 1), ["", *_PHRASES], _PHRASES], names=_BIGRAM_COLUMNS
    )
    counts = counts.reindex(grid, fill_value=0).astype("int64")
    log_likelihoods = np.log(
        (counts + 1) / (counts + 1).groupby(level=_BIGRAM_COLUMNS[:2]).transform("sum")
    )
    log_priors = np.log(counts.loc[1].sum() + 1)
    lookup = F.broadcast(
        history.sparkSession.createDataFrame(
            pa.Table.from_pandas(log_likelihoods.reset_index())
        )
    )

    def classify(summaries: DataFrame) -> DataFrame:
        terms = (
            summaries.select("*", _explode_bigrams())
            .join(lookup, _BIGRAM_COLUMNS)
            .groupBy(*summaries.columns)
        )
        scored = terms.agg(
            *(
                (F.sum(label) + float(log_priors[label])).alias(label)
                for label in SENTIMENT_LABELS
            )
        )
        candidates = (
            F.struct(F.round(label, 9).alias("score"), F.lit(label).alias("name"))
            for label in SENTIMENT_LABELS
        )
        confidence = 1 / sum(
            F.exp(F.col(label) - F.greatest(*SENTIMENT_LABELS))
            for label in SENTIMENT_LABELS
        )
        prediction = {
            "direction": F.greatest(*candidates)["name"],
            "confidence": confidence,
            "model": F.lit("story_bigrams"),
        }
        return scored.withColumns(prediction)

    return classify


def _explode_bigrams() -> Column:
    """Explode ``story`` into one row per phrase: its lag in bars, the previous phrase and the phrase itself."""

    def build_bigram(phrase: Column, index: Column) -> Column:
        fields = (
            F.size("story") - index,
            F.coalesce(F.get("story", index - 1), F.lit("")),
            phrase,
        )
        return F.struct(
            *(field.alias(name) for field, name in zip(fields, _BIGRAM_COLUMNS))
        )

    return F.inline(F.transform("story", build_bigram))


def sentiment_signals(history: DataFrame, classifier: SentimentClassifier) -> DataFrame:
    """Return one ``sentiment`` signal per symbol at its latest bar. Unparseable responses become ``NO_OPINION``."""
    return classifier(build_bar_summaries(history)).select(
        *SIGNAL_SOURCE_COLUMNS,
        F.lit("sentiment").alias("signal_type"),
        F.coalesce("direction", F.lit(NO_OPINION)).alias("direction"),
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
        F.lit(None).cast("double").alias("predicted_price"),
        F.to_json(F.struct("model", "story")).alias("details"),
    )
