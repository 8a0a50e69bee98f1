-- uses: current_bars
SELECT symbol, bar_time, market, year(bar_date)::INT AS year, month(bar_date)::INT AS month, day(bar_date)::INT AS day,
       open, high, low, close, volume, price_range, body_size, upper_shadow, lower_shadow, is_bullish
FROM current_bars
WHERE market = 'crypto' AND bar_date BETWEEN DATE '2025-12-31' AND DATE '2026-02-23'
