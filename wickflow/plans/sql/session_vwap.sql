-- uses: current_bars
SELECT symbol, bar_time, (high + low + close) / 3 AS typical_price, sum(volume) OVER w AS session_volume,
       sum(typical_price * volume) OVER w / nullif(session_volume, 0) AS session_vwap, vwap AS feed_vwap
FROM current_bars
WINDOW w AS (PARTITION BY symbol, bar_date ORDER BY bar_time)
