-- uses: current_bars
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, bar_time) AS minute_start,
       arg_max(close, bar_time) AS close, sum(volume) AS volume
FROM current_bars
GROUP BY ALL
