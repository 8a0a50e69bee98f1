-- uses: screened_backfill
SELECT backfill_id, bar_time, symbol, market, open, high, low, close, price, volume, trades, vwap,
       high - low AS price_range, abs(close - open) AS body_size,
       high - greatest(open, close) AS upper_shadow, least(open, close) - low AS lower_shadow,
       close > open AS is_bullish, bar_interval
FROM screened_backfill
WHERE reject_reason IS NULL OR reject_reason IN ('not_finite', 'bad_time', 'no_market')
