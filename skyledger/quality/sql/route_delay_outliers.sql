WITH centred AS (
    SELECT fl_date, airline_code, fl_number, origin, dest, arr_delay,
           count(*) OVER (PARTITION BY origin, dest) AS route_flights,
           median(arr_delay) OVER (PARTITION BY origin, dest) AS route_median
    FROM ${silver_load}
    WHERE arr_delay IS NOT NULL
), spread AS (
    SELECT *, median(abs(arr_delay - route_median)) OVER (PARTITION BY origin, dest) AS route_mad FROM centred
)
SELECT *, (arr_delay - route_median) / greatest(route_mad, 1) AS score
FROM spread
WHERE route_flights >= 10 AND abs(score) > 20
