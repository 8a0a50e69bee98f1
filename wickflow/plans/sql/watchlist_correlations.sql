-- uses: minute_bars
WITH returns AS (
    SELECT later.symbol, later.minute_start, later.close / earlier.close - 1 AS gain
    FROM minute_bars later
    JOIN minute_bars earlier
      ON earlier.symbol = later.symbol AND earlier.minute_start + INTERVAL 1 MINUTE = later.minute_start
    WHERE earlier.close > 0
), entries AS (
    -- DuckDB maps letter to letter, while Unicode turns a sharp s into two letters.
    SELECT watchlist_id, upper(replace(symbol, 'ß', 'ss')) AS symbol FROM watchlists
), pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM entries a JOIN entries b USING (watchlist_id)
    WHERE symbol_a < symbol_b
)
SELECT symbol_a, symbol_b, count(*) AS shared_minutes, corr(a.gain, b.gain) AS correlation
FROM pairs
JOIN returns a ON a.symbol = symbol_a
JOIN returns b ON b.symbol = symbol_b AND b.minute_start = a.minute_start
GROUP BY ALL
HAVING shared_minutes >= 20 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain)
