-- uses: current_bars
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY bar_time))::INT AS bar_no,
       bar_time, open, high, low, close, volume
FROM (SELECT * FROM current_bars QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) <= 60)
