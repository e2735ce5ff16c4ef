WITH records AS (
    FROM flights_raw
), taxied AS (
    SELECT flight,
           min(try_cast(regexp_extract(COLUMNS('^taxi_'), '^ *([+-]?[0-9]{1,9}([.][0-9]+)?) *$', 1) AS DOUBLE))
    FROM ${typed_records}
    GROUP BY flight
), movements AS (
    SELECT flight.origin AS airport_code, 'out' AS direction, flight.fl_date, taxi_out AS minutes FROM taxied
    UNION ALL
    SELECT flight.dest, 'in', flight.fl_date, taxi_in FROM taxied
)
SELECT airport_code, direction, year(fl_date)::INTEGER AS flight_year, count(*) AS flights,
       quantile_cont(minutes, 0.1) AS unimpeded_minutes,
       median(minutes) AS median_minutes,
       quantile_cont(minutes, 0.9) AS p90_minutes,
       avg(minutes) - quantile_cont(minutes, 0.1) AS avg_queue_minutes
FROM movements
WHERE minutes > 0
GROUP BY airport_code, direction, flight_year
HAVING count(*) >= 10
