-- uses: anomaly_signals, trend_signals, prediction_signals
SELECT a.market, timezone('UTC', bar_time)::DATE AS bar_date,
       (row_number() OVER (PARTITION BY a.market, bar_date ORDER BY round(a.confidence, 6) DESC, symbol, bar_time))::INT
           AS rank_no,
       symbol, bar_time, anomaly_type, a.confidence, t.direction AS trend_direction, p.direction AS prediction_direction
FROM anomaly_signals a
JOIN trend_signals t USING (symbol, bar_time)
JOIN prediction_signals p USING (symbol, bar_time)
WHERE a.direction = 'ANOMALY'
QUALIFY rank_no <= 10
