-- uses: current_bars
WITH ratios AS (
    SELECT market, symbol, window_size,
           if(avg(volume) OVER w > 0, volume / avg(volume) OVER w, 0) AS volume_ratio,
           if(avg(price_range) OVER w > 0, price_range / avg(price_range) OVER w, 0) AS price_ratio
    FROM current_bars, unnest([10, 20, 50]) AS sizes(window_size)
    WINDOW w AS (PARTITION BY symbol, window_size ORDER BY bar_time ROWS BETWEEN window_size PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w >= 10
)
SELECT market, window_size, volume_limit, price_limit, count(*) AS scored_bars,
       count(*) FILTER (flagged) AS flagged_bars, count(DISTINCT symbol) FILTER (flagged) AS flagged_symbols
FROM (
    SELECT *, volume_ratio - volume_limit > 1e-9 OR price_ratio - price_limit > 1e-9 AS flagged
    FROM ratios, unnest([2, 3, 5]::DOUBLE[]) AS v(volume_limit), unnest([2, 2.5, 4]::DOUBLE[]) AS p(price_limit)
)
GROUP BY ALL
