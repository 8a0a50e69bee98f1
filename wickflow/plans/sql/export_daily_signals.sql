-- uses: stored_signals
SELECT market, symbol, timezone('UTC', bar_time)::DATE AS bar_date, count(*) AS signal_count,
       count(*) FILTER (direction = 'ANOMALY') AS anomaly_count,
       count(*) FILTER (signal_type = 'prediction') AS prediction_count,
       min(bar_time) AS first_time, max(bar_time) AS last_time,
       arg_max(predicted_price, bar_time) FILTER (signal_type = 'prediction') AS last_predicted_price
FROM stored_signals
GROUP BY ALL
