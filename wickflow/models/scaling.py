"""Min-max scaling that makes features comparable across symbols."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.functions.candles import candle_features
from wickflow.functions.numbers import ratio_or_zero
from wickflow.operators.bars import bar_series
from wickflow.schemas import BAR_KEY, CANDLE_SIZES

SCALED_COLUMNS = ("close", "volume", *CANDLE_SIZES)


def normalised_features(history: DataFrame) -> DataFrame:
    """Min-max scale the close, volume and candle sizes of every current bar to [0, 1] per symbol."""

    def min_max_scale(name: str) -> Column:
        min_value = F.col(f"{name}_min")
        max_value = F.col(f"{name}_max")
        return ratio_or_zero(F.col(name) - min_value, max_value - min_value).alias(
            f"{name}_scaled"
        )

    bars = (
        bar_series(history)
        .with_columns(**candle_features())
        .extremes(*SCALED_COLUMNS)
        .frame()
    )
    return bars.select(*BAR_KEY, *map(min_max_scale, SCALED_COLUMNS), "is_bullish")
