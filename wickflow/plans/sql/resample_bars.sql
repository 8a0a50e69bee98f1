-- uses: current_bars
SELECT bucket_size, symbol, market, time_bucket(to_minutes(width), bar_time) AS bucket_start,
       arg_min(open, bar_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_time) AS close,
       sum(volume) AS volume, sum(trades)::BIGINT AS trades, count(*) AS bar_count
FROM (SELECT *, unnest(['5m', '1h', '1d']) AS bucket_size, unnest([5, 60, 1440]) AS width FROM current_bars)
GROUP BY ALL
