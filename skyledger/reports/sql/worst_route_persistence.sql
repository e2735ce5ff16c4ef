WITH years AS (
    SELECT airline_code, origin, dest, year(fl_date)::INTEGER AS flight_year,
           CASE WHEN count(*) >= 100 THEN '100+' WHEN count(*) >= 50 THEN '50-99' ELSE '10-49' END AS size_band,
           round(avg(arr_delay)::DECIMAL(28, 10), 2)::DOUBLE AS delay
    FROM ${silver_load}
    WHERE arr_delay IS NOT NULL
    GROUP BY airline_code, origin, dest, flight_year
    HAVING count(*) >= 10
), routes AS (
    SELECT a.flight_year, a.size_band, a.delay, b.delay AS next_delay,
           rank() OVER (cohort ORDER BY a.delay DESC) <= ceil(count(*) OVER cohort / 10) AS worst,
           rank() OVER (cohort ORDER BY b.delay DESC) <= ceil(count(*) OVER cohort / 10) AS worst_next
    FROM years a
    JOIN years b ON a.airline_code IS NOT DISTINCT FROM b.airline_code AND a.origin = b.origin AND a.dest = b.dest
        AND a.flight_year + 1 = b.flight_year
    WINDOW cohort AS (PARTITION BY a.flight_year, a.size_band)
)
SELECT flight_year, size_band, count(*) AS routes,
       count(*) FILTER (worst) AS worst_routes,
       count(*) FILTER (worst AND worst_next) AS still_worst,
       avg(delay) FILTER (worst) AS worst_avg_delay,
       avg(next_delay) FILTER (worst) AS worst_next_avg_delay,
       CASE WHEN min(delay) < max(delay) THEN regr_slope(next_delay, delay) END AS carry_over
FROM routes
GROUP BY flight_year, size_band
