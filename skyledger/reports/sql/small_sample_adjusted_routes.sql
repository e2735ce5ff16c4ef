WITH with_airline AS (
    SELECT *, avg(arr_delay) OVER (PARTITION BY airline_code) AS airline_delay,
           avg(if(cancelled = 1, 1, 0)) OVER (PARTITION BY airline_code) AS airline_cancelled
    FROM ${silver_load}
)
SELECT airline_code, origin, dest,
       count(*) AS flights,
       count(arr_delay) AS timed_flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       avg(arr_delay) AS avg_arr_delay,
       (coalesce(sum(arr_delay), 0) + 100 * min(airline_delay)) / (timed_flights + 100) AS adjusted_delay,
       100 * (cancelled_flights + 100 * min(airline_cancelled)) / (flights + 100) AS adjusted_cancelled_pct
FROM with_airline
GROUP BY airline_code, origin, dest
