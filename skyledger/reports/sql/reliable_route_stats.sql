SELECT airline, airline_code, origin, origin_city, dest, dest_city,
       count(*) AS total_flights,
       count(arr_delay) AS n_arr_delay,
       round(avg(arr_delay)::DECIMAL(28, 10), 2)::DOUBLE AS avg_arr_delay_min,
       stddev_samp(arr_delay) / sqrt(count(arr_delay)) AS arr_delay_std_error,
       count(delay_due_carrier) AS n_carrier,
       round(avg(delay_due_carrier)::DECIMAL(28, 10), 2)::DOUBLE AS avg_carrier_delay,
       count(delay_due_weather) AS n_weather,
       round(avg(delay_due_weather)::DECIMAL(28, 10), 2)::DOUBLE AS avg_weather_delay,
       count(delay_due_nas) AS n_nas,
       round(avg(delay_due_nas)::DECIMAL(28, 10), 2)::DOUBLE AS avg_nas_delay,
       count(delay_due_security) AS n_security,
       round(avg(delay_due_security)::DECIMAL(28, 10), 2)::DOUBLE AS avg_security_delay,
       count(delay_due_late_aircraft) AS n_late_aircraft,
       round(avg(delay_due_late_aircraft)::DECIMAL(28, 10), 2)::DOUBLE AS avg_late_aircraft_delay
FROM ${silver_load}
GROUP BY ALL
HAVING count(*) >= 100 AND count(arr_delay) > 0
