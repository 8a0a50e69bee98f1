-- uses: usable_bars, current_bars
WITH first_bars AS (
    SELECT market, timezone('UTC', bar_time)::DATE AS bar_date, bar_id, true AS was_there
    FROM usable_bars
    WHERE timezone('UTC', received_at) < bar_date + INTERVAL 1 DAY
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, bar_time)
)
SELECT market, bar_date, count(was_there) AS bars_before, count(symbol) AS bars_after,
       count(*) FILTER (was_there IS NULL) AS bars_added,
       count(*) FILTER (symbol IS NULL) AS bars_removed,
       bool_or(was_there IS NULL OR symbol IS NULL) AS rewritten
FROM first_bars FULL JOIN current_bars USING (market, bar_date, bar_id)
GROUP BY ALL
