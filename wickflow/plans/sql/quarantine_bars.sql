-- uses: screened_backfill
SELECT backfill_id, reject_reason, symbol, market, time_text, open, high, low, close, price, volume
FROM screened_backfill
WHERE reject_reason IS NOT NULL
