-- uses: current_bars
WITH lines AS (
    SELECT *, (count(*) OVER w)::INT AS window_size,
           if(window_size >= 10, avg(close) OVER w + regr_slope(close, x) OVER w * (x - avg(x) OVER w), NULL)
               AS predicted_price,
           if(min(close) OVER w = max(close) OVER w, 1, regr_r2(close, x) OVER w) AS fit,
           if(abs(predicted_price - close) <= 1e-9 * abs(close), 0, predicted_price - close) AS price_delta
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS x FROM current_bars)
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, bar_time, market, close,
       CASE WHEN window_size < 10 THEN 'INSUFFICIENT_DATA' WHEN price_delta > 0 THEN 'UP' ELSE 'DOWN' END AS direction,
       if(window_size < 10 OR fit < 1e-9, 0, fit) AS confidence,
       predicted_price, price_delta, window_size
FROM lines
