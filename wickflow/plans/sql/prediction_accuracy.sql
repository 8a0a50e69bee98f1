-- uses: prediction_signals
SELECT symbol, count(*) AS scored_bars, avg(abs(price_delta)) AS mae, sqrt(avg(price_delta ** 2)) AS rmse,
       avg(abs(close - previous)) AS naive_mae,
       count(*) FILTER (upcoming <> close) AS next_moves,
       count(*) FILTER (if(direction = 'UP', upcoming > close, upcoming < close)) / nullif(next_moves, 0) AS hit_rate
FROM (
    SELECT *, lag(close) OVER w AS previous, lead(close) OVER w AS upcoming
    FROM prediction_signals
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
)
WHERE direction IN ('UP', 'DOWN')
GROUP BY symbol
