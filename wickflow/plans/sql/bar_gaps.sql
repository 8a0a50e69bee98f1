-- uses: current_bars
SELECT symbol, bar_time AS last_before, first_after, market, ceil(steps)::BIGINT - 1 AS missing_bars
FROM (
    SELECT *, lead(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time) AS first_after,
           (epoch_us(first_after) - epoch_us(bar_time)) / if(bar_interval = '1s', 1e6, 6e7) AS steps
    FROM current_bars
)
WHERE steps > 1 AND NOT (market = 'stock' AND bar_date <> timezone('UTC', first_after)::DATE)
