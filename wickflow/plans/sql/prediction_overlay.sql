-- uses: current_bars, prediction_signals
SELECT symbol, bar_time, b.market, open, high, low, b.close, volume, predicted_price, direction, confidence
FROM current_bars b
LEFT JOIN (SELECT * FROM prediction_signals WHERE window_size >= 10) USING (symbol, bar_time)
