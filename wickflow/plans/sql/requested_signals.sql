-- uses: stored_signals
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY bar_time DESC, signal_type))::INT AS signal_no,
       symbol, bar_time, signal_type, direction, confidence, predicted_price
FROM dashboard_requests JOIN stored_signals USING (symbol)
WHERE bar_time <= requested_at
QUALIFY signal_no <= coalesce(signal_limit, 20)
