-- uses: current_bars, anomaly_signals
SELECT market, minute_start, count(*) AS symbol_count, count(*) FILTER (move > 0) AS rising,
       count(*) FILTER (move < 0) AS falling, count(*) FILTER (flagged) AS anomalous,
       avg(flagged::INT) AS anomalous_share
FROM (
    SELECT market, time_bucket(INTERVAL 1 MINUTE, bar_time) AS minute_start, symbol,
           arg_max(close, bar_time) - arg_min(open, bar_time) AS move, bool_or(direction = 'ANOMALY') AS flagged
    FROM current_bars JOIN anomaly_signals USING (symbol, bar_time, market)
    GROUP BY ALL
)
GROUP BY ALL
