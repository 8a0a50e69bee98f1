-- uses: usable_bars, current_bars
SELECT symbol, bar_time, market, bar_id, open, high, low, close, price, volume, trades, vwap, bar_interval,
       stored_rows, version_count, revised
FROM current_bars
JOIN (
    SELECT symbol, bar_time, count(*) AS stored_rows, count(DISTINCT bar_id) AS version_count,
           count(DISTINCT (open, high, low, close, volume)) > 1 AS revised
    FROM bar_history
    WHERE bar_id IN (SELECT bar_id FROM usable_bars)
    GROUP BY ALL
) USING (symbol, bar_time)
