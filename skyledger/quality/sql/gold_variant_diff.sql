WITH records AS (
    FROM flights_raw
), sides AS (
    SELECT 'silver' AS side, * FROM ${gold_route_stats}
    UNION ALL BY NAME
    SELECT 'raw' AS side, * FROM ${raw_route_stats}
)
SELECT airline, airline_code, origin, origin_city, dest, dest_city,
       if(count(*) = 2, 'differs', min(side) || '_only') AS status,
       min(total_flights) FILTER (side = 'silver') AS silver_flights,
       min(total_flights) FILTER (side = 'raw') AS raw_flights,
       min(avg_arr_delay_min) FILTER (side = 'silver') AS silver_avg_arr_delay,
       min(avg_arr_delay_min) FILTER (side = 'raw') AS raw_avg_arr_delay,
       min(cancellation_rate_pct) FILTER (side = 'silver') AS silver_cancellation_pct,
       min(cancellation_rate_pct) FILTER (side = 'raw') AS raw_cancellation_pct
FROM sides
GROUP BY airline, airline_code, origin, origin_city, dest, dest_city
HAVING count(DISTINCT (total_flights, avg_arr_delay_min, cancellation_rate_pct)) = count(*)
