-- uses: current_bars
SELECT market, bar_date, if(day_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY market, bar_date, side ORDER BY abs(day_return) DESC, symbol))::INT AS rank_no,
       symbol, open, close, volume, day_return
FROM (
    SELECT *, close / if(open > 0, open, NULL) - 1 AS day_return
    FROM (
        SELECT market, bar_date, symbol, arg_min(open, bar_time) AS open, arg_max(close, bar_time) AS close,
               sum(volume) AS volume
        FROM current_bars
        GROUP BY ALL
    )
)
WHERE day_return <> 0
QUALIFY rank_no <= 10
