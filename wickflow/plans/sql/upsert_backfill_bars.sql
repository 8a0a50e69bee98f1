-- uses: current_bars, backup_bars
WITH actions AS (
    SELECT symbol, bar_time,
           CASE WHEN s.bar_id IS NULL THEN 'inserted'
                WHEN b.backfill_id IS NULL THEN 'kept'
                WHEN (s.open, s.high, s.low, s.close, s.volume) = (b.open, b.high, b.low, b.close, b.volume)
                    THEN 'confirmed'
                ELSE 'updated'
           END AS merge_action
    FROM current_bars s FULL JOIN backup_bars b USING (symbol, bar_time)
)
SELECT symbol, bar_time, market, open, high, low, close, price, volume, trades, vwap, bar_interval, merge_action
FROM actions JOIN current_bars USING (symbol, bar_time)
WHERE merge_action IN ('kept', 'confirmed')
UNION ALL
SELECT symbol, bar_time, market, open, high, low, close, price, volume, trades, vwap, bar_interval, merge_action
FROM actions JOIN backup_bars USING (symbol, bar_time)
WHERE merge_action IN ('inserted', 'updated')
