-- uses: current_bars
SELECT symbol, bar_time, market,
       CASE WHEN confidence > 7e-1 THEN 'STRONG_' || colour WHEN confidence > 4e-1 THEN 'WEAK_' || colour
            ELSE 'NEUTRAL'
       END AS direction,
       confidence, upper_shadow, lower_shadow
FROM (
    SELECT *, if(high = low, 0, body_size / price_range) AS confidence, if(is_bullish, 'BULLISH', 'BEARISH') AS colour
    FROM current_bars
)
