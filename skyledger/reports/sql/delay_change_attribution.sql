WITH flights AS (
    SELECT airline_code, origin, dest, year(fl_date)::INTEGER AS flight_year, arr_delay
    FROM ${silver_load}
    WHERE airline_code IS NOT NULL AND arr_delay IS NOT NULL
), routes_before AS (
    SELECT airline_code, origin, dest, flight_year + 1 AS flight_year, avg(arr_delay) AS route_before
    FROM flights
    GROUP BY ALL
), airlines_before AS (
    SELECT airline_code, flight_year + 1 AS flight_year, avg(arr_delay) AS airline_before FROM flights GROUP BY ALL
)
SELECT airline_code, flight_year,
       count(*) AS flights,
       any_value(airline_before) AS previous_avg_delay,
       avg(arr_delay) AS avg_arr_delay,
       avg(coalesce(arr_delay - route_before, 0)) AS same_routes_effect,
       avg(coalesce(route_before - airline_before, 0)) AS route_mix_effect,
       avg(if(route_before IS NULL, arr_delay - airline_before, 0)) AS new_routes_effect
FROM flights
JOIN airlines_before USING (airline_code, flight_year)
LEFT JOIN routes_before USING (airline_code, origin, dest, flight_year)
GROUP BY ALL
