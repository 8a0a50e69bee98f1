"""Property-based tests on short, randomly generated bar histories."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_series as plain
from tests.support import (
    assert_rows_equal,
    make_bar,
    write_stream_file,
    minute,
    collect_rows,
    to_dataframe,
)
from wickflow.operators.detectors import BUILT_IN_DETECTORS, Detector, DetectorResult
from wickflow.operators.signals import all_signals
from wickflow.schemas import BAR_HISTORY, SIGNAL_TABLE
from wickflow.sources.tables import open_table
from wickflow.streaming.runs import StreamRun
from wickflow.streaming.scoring import score_signals

SIGNAL_KEY = "symbol bar_time signal_type"
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)

BAR_VALUES_STRATEGY = st.fixed_dictionaries(
    dict(
        close=st.integers(90, 110),
        volume=st.sampled_from([1.0, 2.5, 40.0]),
        trades=st.integers(1, 9),
        symbol=st.sampled_from(["AAA", ""]),
    )
)
ORDERED_BARS_STRATEGY = st.lists(BAR_VALUES_STRATEGY, min_size=45, max_size=70).map(
    lambda rows: [make_bar(i, **row) for i, row in enumerate(rows)]
)


class MaxTradesDetector(Detector):
    signal_type, window_size, min_history = "busiest", 30, 3

    def judge(self, history):
        excess_trades = F.col("trades") - history.aggregate(F.max("trades"))
        return DetectorResult(
            F.when(excess_trades > 0, "RECORD").otherwise("USUAL"), excess_trades
        )


@HYPOTHESIS_SETTINGS
@given(bars=ORDERED_BARS_STRATEGY, cutoff=st.integers(25, 44))
def test_later_bars_never_change_earlier_signals(spark, bars, cutoff):
    earlier_signals = [
        row
        for row in collect_rows(all_signals(to_dataframe(spark, bars[::-1])))
        if row["bar_time"] < minute(cutoff)
    ]
    assert_rows_equal(earlier_signals, plain.signals(bars[:cutoff]), SIGNAL_KEY)


@HYPOTHESIS_SETTINGS
@given(bars=ORDERED_BARS_STRATEGY, split_index=st.integers(1, 44))
def test_streaming_signals_match_batch_for_in_order_bars(
    spark, tmp_path_factory, bars, split_index
):
    folder = tmp_path_factory.mktemp("live")
    detectors = [*BUILT_IN_DETECTORS, MaxTradesDetector()]
    for batch_rows in (bars[:split_index], bars[split_index:]):
        source = write_stream_file(folder / "bars", batch_rows, BAR_HISTORY)
        score_signals(
            spark,
            StreamRun(f"{folder}/home"),
            source=source,
            target=f"{folder}/out",
            detectors=detectors,
        )
    streaming_signals = open_table(spark, f"{folder}/out").read(SIGNAL_TABLE)
    assert_rows_equal(
        streaming_signals,
        all_signals(to_dataframe(spark, bars), detectors),
        SIGNAL_KEY,
        0,
    )
