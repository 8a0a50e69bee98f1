-- uses: current_bars
WITH errors AS (
    SELECT symbol, window_size, x, close,
           abs(avg(close) OVER w + regr_slope(close, x) OVER w * (x - avg(x) OVER w) - close) AS miss
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS x FROM current_bars),
         unnest([10, 20, 40, 60]) AS sizes(window_size)
    WINDOW w AS (PARTITION BY symbol, window_size ORDER BY x ROWS BETWEEN window_size PRECEDING AND 1 PRECEDING)
), means AS (
    SELECT symbol, window_size, count(*) AS scored_bars, avg(if(miss <= 1e-9 * abs(close), 0, miss)) AS mae,
           mae <= 1.000001 * min(mae) OVER (PARTITION BY symbol) AS is_good
    FROM errors
    WHERE x > 10
    GROUP BY symbol, window_size
)
SELECT symbol, window_size, scored_bars, mae,
       window_size = min(window_size) FILTER (is_good) OVER (PARTITION BY symbol) AS is_best
FROM means
