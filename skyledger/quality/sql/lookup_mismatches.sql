WITH flights AS ${silver_load}, mentions (field, code, seen_name, listed_code, listed_name, fl_date) AS (
    SELECT 'airline', f.airline_code, f.airline, c.airline_code, c.airline, fl_date
    FROM flights f LEFT JOIN carriers c ON f.airline_code = c.airline_code
    UNION ALL
    SELECT 'origin', origin, origin_city, airport_code, city, fl_date
    FROM flights LEFT JOIN airports ON origin = airport_code
    UNION ALL
    SELECT 'dest', dest, dest_city, airport_code, city, fl_date
    FROM flights LEFT JOIN airports ON dest = airport_code
)
SELECT field, code, seen_name, if(listed_code IS NULL, 'unknown_code', 'name_differs') AS problem, listed_name,
       count(*) AS flights, min(fl_date) AS first_date, max(fl_date) AS last_date
FROM mentions
WHERE listed_code IS NULL OR (listed_name IS NOT NULL AND seen_name IS DISTINCT FROM listed_name)
GROUP BY ALL
