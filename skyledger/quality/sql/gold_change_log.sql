WITH sides AS (
    SELECT 'before' AS side, * FROM ${gold_route_stats}
    UNION ALL
    SELECT 'after', * FROM ${gold_incremental_refresh}
)
SELECT airline, airline_code, origin, origin_city, dest, dest_city,
       if(count(*) = 2, 'differs', min(side) || '_only') AS status,
       max(total_flights) FILTER (side = 'before') AS before_flights,
       max(total_flights) FILTER (side = 'after') AS after_flights,
       max(avg_arr_delay_min) FILTER (side = 'before') AS before_avg_arr_delay,
       max(avg_arr_delay_min) FILTER (side = 'after') AS after_avg_arr_delay,
       max(cancellation_rate_pct) FILTER (side = 'before') AS before_cancellation_pct,
       max(cancellation_rate_pct) FILTER (side = 'after') AS after_cancellation_pct
FROM sides
GROUP BY airline, airline_code, origin, origin_city, dest, dest_city
HAVING count(*) = count(DISTINCT (total_flights, avg_arr_delay_min, cancellation_rate_pct))
