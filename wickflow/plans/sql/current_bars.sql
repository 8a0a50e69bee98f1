-- uses: usable_bars
SELECT *,
       timezone('UTC', bar_time)::DATE AS bar_date,
       high - low AS price_range,
       abs(close - open) AS body_size,
       high - greatest(open, close) AS upper_shadow,
       least(open, close) - low AS lower_shadow,
       close > open AS is_bullish
FROM usable_bars
QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, bar_time)
