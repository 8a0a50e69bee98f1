-- uses: current_bars
SELECT request_id, (row_number() OVER w)::INT AS bar_no, symbol, bar_time, open, high, low, close, volume,
       bar_no <= 20 AS in_preview, if(age = 1, close - lag(close) OVER w, NULL) AS latest_change
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY bar_time DESC) AS age
    FROM dashboard_requests JOIN current_bars USING (symbol)
    WHERE bar_time <= requested_at
    QUALIFY age <= coalesce(bar_limit, 120)
)
WINDOW w AS (PARTITION BY request_id ORDER BY bar_time)
