WITH chronic AS (
    SELECT airline_code, fl_number, origin, dest, date_trunc('month', fl_date)::DATE AS flight_month,
           count(*) AS n, count(*) FILTER (arr_delay > 30 OR cancelled = 1) AS bad
    FROM ${silver_load}
    WHERE airline_code IS NOT NULL AND fl_number IS NOT NULL
    GROUP BY ALL
    HAVING n >= 10 AND bad > n / 2
), runs AS (
    SELECT *, flight_month - to_months(row_number() OVER (
        PARTITION BY airline_code, fl_number, origin, dest ORDER BY flight_month
    )::INTEGER) AS run
    FROM chronic
)
SELECT airline_code, fl_number, origin, dest, min(flight_month) AS first_month, max(flight_month) AS last_month,
       count(*)::INTEGER AS months, sum(n)::BIGINT AS flights, sum(bad)::BIGINT AS bad_flights
FROM runs
GROUP BY airline_code, fl_number, origin, dest, run
