-- uses: usable_bars
SELECT symbol, market, time_bucket(INTERVAL 5 MINUTE, bar_time) AS bucket_start,
       arg_min(open, bar_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_time) AS close,
       sum(volume) AS volume, sum(trades)::BIGINT AS trades, count(*) AS bar_count
FROM (
    SELECT *
    FROM usable_bars
    WHERE received_at <= bar_time + INTERVAL 10 MINUTE
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, bar_time)
)
GROUP BY ALL
