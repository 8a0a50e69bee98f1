-- uses: screened_backfill
SELECT *
FROM screened_backfill
WHERE reject_reason IS NULL AND closed IS NOT FALSE
QUALIFY backfill_id = max(backfill_id) OVER (PARTITION BY symbol, bar_time)
