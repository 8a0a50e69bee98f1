-- uses: current_bars
SELECT symbol, bar_time,
       coalesce((close - min(close) OVER w)
           / nullif(max(close) OVER w - min(close) OVER w, 0), 0) AS close_scaled,
       coalesce((volume - min(volume) OVER w)
           / nullif(max(volume) OVER w - min(volume) OVER w, 0), 0) AS volume_scaled,
       coalesce((price_range - min(price_range) OVER w)
           / nullif(max(price_range) OVER w - min(price_range) OVER w, 0), 0) AS price_range_scaled,
       coalesce((body_size - min(body_size) OVER w)
           / nullif(max(body_size) OVER w - min(body_size) OVER w, 0), 0) AS body_size_scaled,
       coalesce((upper_shadow - min(upper_shadow) OVER w)
           / nullif(max(upper_shadow) OVER w - min(upper_shadow) OVER w, 0), 0) AS upper_shadow_scaled,
       coalesce((lower_shadow - min(lower_shadow) OVER w)
           / nullif(max(lower_shadow) OVER w - min(lower_shadow) OVER w, 0), 0) AS lower_shadow_scaled,
       is_bullish
FROM current_bars
WINDOW w AS (PARTITION BY symbol)
