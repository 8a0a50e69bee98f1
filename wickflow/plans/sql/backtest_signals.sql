-- uses: trend_signals, prediction_signals
WITH bars AS (
    SELECT symbol, bar_time, close, unnest(['trend', 'prediction']) AS signal_type,
           unnest([t.direction LIKE '%BULLISH', p.direction = 'UP']) AS held
    FROM prediction_signals p JOIN trend_signals t USING (symbol, bar_time)
    WHERE close > 0
), steps AS (
    SELECT *, lead(close) OVER (PARTITION BY symbol, signal_type ORDER BY bar_time) AS next_close
    FROM bars
    QUALIFY next_close IS NOT NULL
), curve AS (
    SELECT *, greatest(max(equity) OVER (PARTITION BY symbol, signal_type ORDER BY bar_time), 0) - equity AS fall
    FROM (
        SELECT *, sum(if(held, ln(next_close / close), 0)) OVER w AS equity, sum((NOT held)::INT) OVER w AS trade
        FROM steps
        WINDOW w AS (PARTITION BY symbol, signal_type ORDER BY bar_time)
    )
), trades AS (
    SELECT symbol, signal_type, count(*) AS trade_count, count(*) FILTER (won) AS winning_trades
    FROM (
        SELECT symbol, signal_type, arg_max(next_close, bar_time) > arg_min(close, bar_time) AS won
        FROM curve WHERE held GROUP BY symbol, signal_type, trade
    )
    GROUP BY ALL
), totals AS (
    SELECT symbol, signal_type, arg_max(equity, bar_time) AS earned, max(fall) AS worst,
           ln(arg_max(next_close, bar_time) / arg_min(close, bar_time)) AS whole
    FROM curve GROUP BY ALL
)
SELECT symbol, signal_type, coalesce(trade_count, 0) AS trade_count, coalesce(winning_trades, 0) AS winning_trades,
       if(abs(earned) <= 1e-9, 0, earned) AS log_return, if(worst <= 1e-9, 0, worst) AS max_drawdown,
       if(abs(whole) <= 1e-9, 0, whole) AS hold_log_return
FROM totals LEFT JOIN trades USING (symbol, signal_type)
