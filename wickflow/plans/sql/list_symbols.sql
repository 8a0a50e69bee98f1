SELECT symbol, row_number() OVER (ORDER BY symbol) AS symbol_no
FROM (SELECT DISTINCT symbol FROM bar_history)
