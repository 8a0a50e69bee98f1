-- uses: current_bars
WITH baselines AS (
    SELECT *, (count(*) OVER w)::INT AS history_size,
           if(history_size >= 10, avg(volume) OVER w, NULL) AS average_volume,
           if(history_size >= 10, avg(price_range) OVER w, NULL) AS average_price_range
    FROM current_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
), ratios AS (
    SELECT *, if(average_volume <= 0, 0, volume / average_volume) AS volume_ratio,
           if(average_price_range <= 0, 0, price_range / average_price_range) AS price_ratio,
           CASE WHEN volume_ratio - 3 > 1e-9 AND price_ratio - 2.5 > 1e-9 THEN 'volume_and_price'
                WHEN volume_ratio - 3 > 1e-9 THEN 'volume'
                WHEN price_ratio - 2.5 > 1e-9 THEN 'price'
           END AS anomaly_type
    FROM baselines
)
SELECT symbol, bar_time, market,
       CASE WHEN history_size < 10 THEN 'INSUFFICIENT_DATA' WHEN anomaly_type IS NULL THEN 'NORMAL' ELSE 'ANOMALY'
       END AS direction,
       coalesce(greatest(volume_ratio, price_ratio), 0) AS confidence,
       history_size, average_volume, average_price_range, volume_ratio, price_ratio, anomaly_type
FROM ratios
