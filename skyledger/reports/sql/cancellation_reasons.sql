SELECT airline_code, date_trunc('month', fl_date)::DATE AS flight_month,
       count(*) AS flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'A') AS by_carrier,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'B') AS by_weather,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'C') AS by_nas,
       count(*) FILTER (cancelled = 1 AND cancellation_code = 'D') AS by_security,
       count(*) FILTER (cancelled = 1 AND coalesce(cancellation_code, '') NOT IN ('A', 'B', 'C', 'D')) AS by_unknown
FROM ${silver_load}
GROUP BY ALL
