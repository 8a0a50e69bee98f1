WITH arrivals AS (
    SELECT symbol, bar_time, bar_id, count(*) AS copies FROM bar_history WHERE bar_time IS NOT NULL GROUP BY ALL
), classed AS (
    SELECT *,
           (epoch_us(max(bar_time) OVER (PARTITION BY symbol ORDER BY bar_id)) - epoch_us(bar_time)) / 1e6 AS behind,
           CASE WHEN bar_id > min(bar_id) OVER (PARTITION BY symbol, bar_time) THEN 'repeated'
                WHEN behind > 0 THEN 'late'
                ELSE 'in_order'
           END AS class
    FROM arrivals
)
SELECT symbol, sum(copies)::BIGINT AS stored_rows, sum(copies - 1)::BIGINT AS retry_copies,
       count(*) FILTER (class = 'in_order') AS in_order_bars,
       count(*) FILTER (class = 'repeated') AS repeated_bars,
       count(*) FILTER (class = 'late') AS late_bars,
       max(behind) FILTER (class = 'late') AS max_seconds_behind
FROM classed
GROUP BY ALL
