-- uses: current_bars, backup_bars
SELECT symbol, timezone('UTC', bar_time)::DATE AS bar_date,
       count(*) FILTER (bar_id IS NOT NULL AND backfill_id IS NOT NULL) AS paired,
       count(*) FILTER (backfill_id IS NULL) AS only_stored,
       count(*) FILTER (bar_id IS NULL) AS only_backup,
       count(*) FILTER (gap >= 1e-4) AS price_mismatches,
       count(*) FILTER (volumes_differ) AS volume_mismatches,
       max(gap) AS max_price_gap
FROM (
    SELECT symbol, bar_time, bar_id, backfill_id, s.volume <> b.volume AS volumes_differ,
           greatest(abs(s.open - b.open), abs(s.high - b.high), abs(s.low - b.low), abs(s.close - b.close)) AS gap
    FROM current_bars s FULL JOIN backup_bars b USING (symbol, bar_time)
)
GROUP BY ALL
