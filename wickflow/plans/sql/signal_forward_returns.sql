-- uses: current_bars, stored_signals
SELECT market, signal_type, direction, horizon, count(*) AS signal_count, avg(gain) AS mean_return,
       avg(abs(gain)) AS mean_abs_return, avg((gain > 0)::INT) AS up_share
FROM stored_signals
JOIN (
    SELECT symbol, bar_time, horizon, close,
           lead(close, horizon) OVER (PARTITION BY symbol, horizon ORDER BY bar_time) / if(close > 0, close, NULL) - 1
               AS gain
    FROM current_bars, unnest([1, 5, 20]) AS horizons(horizon)
) USING (symbol, bar_time)
WHERE gain IS NOT NULL
GROUP BY ALL
