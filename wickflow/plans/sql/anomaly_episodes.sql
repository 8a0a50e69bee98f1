-- uses: anomaly_signals
SELECT symbol, min(bar_time) AS first_time, max(bar_time) AS last_time, count(*) AS bar_count,
       count(*) FILTER (anomaly_type <> 'price') AS volume_bars,
       count(*) FILTER (anomaly_type <> 'volume') AS price_bars,
       max(confidence) AS peak_confidence
FROM (
    SELECT *, count(*) FILTER (direction <> 'ANOMALY') OVER (PARTITION BY symbol ORDER BY bar_time) AS calm_bars
    FROM anomaly_signals
)
WHERE direction = 'ANOMALY'
GROUP BY symbol, calm_bars
