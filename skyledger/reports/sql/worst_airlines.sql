WITH airlines AS (
    SELECT airline, airline_code, count(*) AS total_flights,
           round(avg(arr_delay)::DECIMAL(28, 10), 2)::DOUBLE AS avg_arr_delay_min,
           round((100 * sum(cancelled) / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS cancellation_rate_pct
    FROM ${silver_load}
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT *,
       CASE WHEN avg_arr_delay_min IS NOT NULL THEN
           (SELECT 1 + count(*) FROM airlines b WHERE b.avg_arr_delay_min > a.avg_arr_delay_min)::INTEGER
       END AS delay_rank,
       CASE WHEN cancellation_rate_pct IS NOT NULL THEN
           (SELECT 1 + count(*) FROM airlines b WHERE b.cancellation_rate_pct > a.cancellation_rate_pct)::INTEGER
       END AS cancellation_rank
FROM airlines a
