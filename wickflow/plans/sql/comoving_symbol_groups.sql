-- uses: watchlist_correlations
WITH RECURSIVE ends AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner, correlation >= 0.5 AS linked
    FROM watchlist_correlations
), reached AS (
    SELECT symbol, symbol AS member FROM ends
    UNION
    SELECT reached.symbol, partner FROM reached JOIN ends ON ends.symbol = member AND linked
)
SELECT symbol, group_symbol, group_size, link_count
FROM (SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY ALL)
JOIN (SELECT symbol, count(*) FILTER (linked) AS link_count FROM ends GROUP BY ALL) USING (symbol)
