-- uses: trend_signals, anomaly_signals, prediction_signals
SELECT symbol, bar_time, market, signal_type, direction, confidence, predicted_price
FROM (
    SELECT *, 'trend' AS signal_type FROM trend_signals
    UNION ALL BY NAME
    SELECT *, 'anomaly' AS signal_type FROM anomaly_signals
    UNION ALL BY NAME
    SELECT *, 'prediction' AS signal_type FROM prediction_signals
)
WHERE direction <> 'INSUFFICIENT_DATA'
