-- uses: current_bars
SELECT symbol, bar_time, open, high, low, close, volume,
       isodow(fixed) <= 5 AND fixed::TIME BETWEEN TIME '09:30' AND TIME '16:00' AS in_fixed_session,
       isodow(exchange) <= 5 AND exchange::TIME BETWEEN TIME '09:30' AND TIME '16:00' AS in_local_session
FROM (
    SELECT *, timezone('UTC', bar_time) - INTERVAL 4 HOUR AS fixed, timezone('America/New_York', bar_time) AS exchange
    FROM current_bars
)
WHERE market = 'stock' AND (in_fixed_session OR in_local_session)
