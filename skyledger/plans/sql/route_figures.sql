-- The gold columns for each route group of `flights` with at least ten rows.
SELECT airline, airline_code, origin, origin_city, dest, dest_city,
       count(*) AS total_flights,
       round(avg(dep_delay)::DECIMAL(28, 10), 2)::DOUBLE AS avg_dep_delay_min,
       round(avg(arr_delay)::DECIMAL(28, 10), 2)::DOUBLE AS avg_arr_delay_min,
       round(avg(distance)::DECIMAL(28, 10), 2)::DOUBLE AS avg_distance_miles,
       round(avg(delay_due_carrier)::DECIMAL(28, 10), 2)::DOUBLE AS avg_carrier_delay,
       round(avg(delay_due_weather)::DECIMAL(28, 10), 2)::DOUBLE AS avg_weather_delay,
       round(avg(delay_due_nas)::DECIMAL(28, 10), 2)::DOUBLE AS avg_nas_delay,
       round(avg(delay_due_late_aircraft)::DECIMAL(28, 10), 2)::DOUBLE AS avg_late_aircraft_delay,
       sum(cancelled) AS total_cancelled,
       round((100 * sum(cancelled) / count(*))::DECIMAL(28, 10), 2)::DOUBLE AS cancellation_rate_pct,
       sum(diverted) AS total_diverted,
       min(fl_date) AS first_flight_date,
       max(fl_date) AS last_flight_date
FROM flights
GROUP BY ALL
HAVING count(*) >= 10
