-- uses: usable_bars, screened_backfill
SELECT bar_id, backfill_id, symbol, bar_time, l.close AS live_close, b.close AS backup_close,
       l.volume AS live_volume, b.volume AS backup_volume
FROM usable_bars l JOIN screened_backfill b USING (symbol, bar_time)
WHERE reject_reason IS NULL AND closed IS NOT FALSE
  AND abs(epoch_us(fetched_at) - epoch_us(received_at)) <= 6 * 3600e6
  AND (abs(l.close - b.close) >= 1e-4 OR l.volume <> b.volume)
