-- uses: stored_signals
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, signal_type))::INT AS signal_no,
       bar_time, signal_type, direction, confidence, predicted_price
FROM stored_signals
QUALIFY signal_no <= 20
