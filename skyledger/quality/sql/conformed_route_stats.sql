WITH tidied AS (
    SELECT translate(trim(COLUMNS('^(airline_code|origin|dest)$'), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
           [airline, airline_code, origin, origin_city, dest, dest_city] AS source, arr_delay, cancelled
    FROM ${silver_load}
)
SELECT t.airline_code, origin, dest, c.airline, o.city AS origin_city, d.city AS dest_city,
       count(*) AS total_flights,
       count(DISTINCT source) AS source_groups,
       avg(arr_delay) AS avg_arr_delay,
       100 * count(*) FILTER (cancelled = 1) / count(*) AS cancelled_pct
FROM tidied t
LEFT JOIN carriers c ON c.airline_code = t.airline_code
LEFT JOIN airports o ON o.airport_code = origin
LEFT JOIN airports d ON d.airport_code = dest
GROUP BY ALL
HAVING count(*) >= 10
