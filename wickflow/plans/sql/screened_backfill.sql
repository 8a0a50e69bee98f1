SELECT *,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(if(regexp_matches(time_text, 'T[\d:.]+$'), time_text || 'Z', time_text) AS TIMESTAMPTZ)
       END AS bar_time,
       CASE WHEN symbol IS NULL OR (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)) IS NOT FALSE
                THEN 'missing_field'
            WHEN price IS NULL OR price <= 0 THEN 'bad_price'
            WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
            WHEN high < low THEN 'high_below_low'
            WHEN high < greatest(open, close) - 1e-4 THEN 'high_not_highest'
            WHEN low > least(open, close) + 1e-4 THEN 'low_not_lowest'
            WHEN isnan(price - close) OR abs(price - close) >= 1e-4 THEN 'price_mismatch'
            WHEN volume = 0 THEN 'zero_volume'
            WHEN NOT (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume))
                THEN 'not_finite'
            WHEN bar_time IS NULL THEN 'bad_time'
            WHEN market IS NULL THEN 'no_market'
       END AS reject_reason
FROM backfill_bars
