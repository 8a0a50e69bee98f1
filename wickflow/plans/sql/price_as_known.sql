-- uses: usable_bars, current_bars
SELECT request_id, r.symbol, requested_at, k.bar_id, k.bar_time, k.close AS known_close, f.close AS final_close
FROM dashboard_requests r
LEFT JOIN usable_bars k ON k.symbol = r.symbol AND k.received_at <= requested_at
LEFT JOIN current_bars f ON f.symbol = k.symbol AND f.bar_time = k.bar_time
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY k.bar_time DESC, k.bar_id DESC) = 1
