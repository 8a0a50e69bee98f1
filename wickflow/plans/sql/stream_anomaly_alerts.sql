-- uses: usable_bars
WITH timely AS (
    SELECT *
    FROM usable_bars
    WINDOW earlier AS (PARTITION BY symbol ORDER BY bar_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY (bar_time > max(bar_time) OVER earlier) IS NOT FALSE
), ratios AS (
    SELECT *, if(avg(volume) OVER w > 0, volume / avg(volume) OVER w, 0) AS volume_ratio,
           if(avg(high - low) OVER w > 0, (high - low) / avg(high - low) OVER w, 0) AS price_ratio,
           volume_ratio - 3 > 1e-9 AS heavy, price_ratio - 2.5 > 1e-9 AS wide
    FROM timely
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w >= 10
)
SELECT symbol, bar_time, market, bar_id,
       CASE WHEN heavy AND wide THEN 'volume_and_price' WHEN heavy THEN 'volume' ELSE 'price' END AS anomaly_type,
       volume_ratio, price_ratio
FROM ratios
WHERE heavy OR wide
