-- uses: current_bars, trend_signals
SELECT symbol, bar_time, market, 'trend' AS signal_type, direction, confidence FROM trend_signals
UNION ALL
SELECT symbol, bar_time, market, 'breakout',
       CASE WHEN close > top THEN 'BREAK_UP' WHEN close < bottom THEN 'BREAK_DOWN' ELSE 'INSIDE' END,
       CASE WHEN close > top THEN close - top WHEN close < bottom THEN bottom - close ELSE 0 END
FROM (
    SELECT *, max(high) OVER w AS top, min(low) OVER w AS bottom
    FROM current_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w >= 10
)
