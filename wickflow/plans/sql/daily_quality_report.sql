-- uses: screened_backfill
SELECT *, bar_count / sum(bar_count) OVER (PARTITION BY fetched_date, market) AS outcome_share
FROM (
    SELECT timezone('UTC', fetched_at)::DATE AS fetched_date, market, coalesce(reject_reason, 'accepted') AS outcome,
           count(*) AS bar_count, count(DISTINCT symbol) AS symbol_count
    FROM screened_backfill
    GROUP BY ALL
)
