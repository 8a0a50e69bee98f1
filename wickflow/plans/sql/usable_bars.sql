SELECT DISTINCT *
FROM bar_history
WHERE bar_time IS NOT NULL AND market IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
