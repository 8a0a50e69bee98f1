SELECT symbol, bar_time, market, bar_id, received_at, open, high, low, close, volume
FROM bar_history
WHERE received_at <= bar_time + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY bar_id) = 1
