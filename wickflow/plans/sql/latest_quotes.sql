-- uses: current_bars
SELECT symbol, bar_time, close AS latest_close, lag(close) OVER w AS previous_close,
       close - previous_close AS close_change
FROM current_bars
WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
QUALIFY lead(bar_time) OVER w IS NULL
