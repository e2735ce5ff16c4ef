WITH flights AS (
    SELECT *, CASE WHEN arr_delay IS NULL AND cancelled = 0 AND diverted = 0 AND elapsed_time > 0 AND crs_elapsed_time > 0
                   THEN dep_delay + elapsed_time - crs_elapsed_time END AS recovered
    FROM ${silver_load}
)
SELECT airline, airline_code, origin, origin_city, dest, dest_city,
       count(*) AS total_flights,
       count(arr_delay) AS reported_delays,
       count(recovered) AS recovered_delays,
       avg(arr_delay) AS reported_avg_delay,
       avg(coalesce(arr_delay, recovered)) AS completed_avg_delay
FROM flights
GROUP BY ALL
HAVING count(*) >= 10 AND count(recovered) > 0
