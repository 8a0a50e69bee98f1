-- uses: minute_bars
SELECT *, false AS filled FROM minute_bars
UNION ALL
SELECT symbol, minute_start + to_minutes(unnest(range(1, apart))), close, 0, true
FROM (
    SELECT *,
           (epoch_us(lead(minute_start) OVER (PARTITION BY symbol ORDER BY minute_start)) - epoch_us(minute_start))
               // 60000000 AS apart
    FROM minute_bars
)
WHERE apart <= 6
