WITH records AS (
    FROM flights_raw
), bronze AS (
    SELECT airline_code, count(*) AS bronze_rows, count(reject_rule) AS rejected_rows,
           count(DISTINCT judged) FILTER (reject_rule IS NULL) AS spellings
    FROM ${judged_records} judged
    GROUP BY ALL
), routes AS (
    SELECT airline_code, count(*) AS size, count(arr_delay) AS timed
    FROM ${silver_load}
    GROUP BY airline, airline_code, origin, origin_city, dest, dest_city
)
SELECT bronze.airline_code, bronze_rows, rejected_rows,
       bronze_rows - rejected_rows - spellings AS exact_repeats,
       spellings - coalesce(sum(size), 0)::BIGINT AS typed_repeats,
       coalesce(sum(size), 0)::BIGINT AS silver_rows,
       coalesce(sum(size) FILTER (size < 10), 0)::BIGINT AS small_group_rows,
       coalesce(sum(size) FILTER (size >= 10 AND timed = 0), 0)::BIGINT AS no_delay_rows,
       coalesce(sum(size) FILTER (size >= 10 AND timed > 0), 0)::BIGINT AS gold_flights
FROM bronze LEFT JOIN routes ON bronze.airline_code IS NOT DISTINCT FROM routes.airline_code
GROUP BY bronze.airline_code, bronze_rows, rejected_rows, spellings
