SELECT grouping(airline_code) = 1 AS all_airlines,
       grouping(origin) = 1 AS all_origins,
       grouping(flight_year) = 1 AS all_years,
       airline_code, origin, flight_year,
       count(*) AS flights,
       count(*) FILTER (arr_delay >= 15) AS late_flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(DISTINCT route) AS routes,
       avg(arr_delay) AS avg_arr_delay
FROM (SELECT *, year(fl_date)::INTEGER AS flight_year, [origin, dest] AS route FROM ${silver_load})
GROUP BY CUBE (airline_code, origin, flight_year)
HAVING count(*) > 0
