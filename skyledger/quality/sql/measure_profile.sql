WITH numbers AS (
    SELECT year(fl_date)::INTEGER AS flight_year,
           COLUMNS(* EXCLUDE (fl_date, airline, airline_code, origin, origin_city, dest, dest_city,
                              cancellation_code))::DOUBLE
    FROM ${silver_load}
)
SELECT flight_year, column_name,
       count(*) FILTER (number IS NULL) AS null_count,
       count(number) AS value_count,
       count(DISTINCT number) AS distinct_values,
       count(*) FILTER (number < 0) AS negative_count,
       min(number) AS min_value,
       max(number) AS max_value,
       avg(number) AS mean_value,
       stddev_samp(number) AS stddev_value
FROM numbers UNPIVOT INCLUDE NULLS (number FOR column_name IN (* EXCLUDE (flight_year)))
GROUP BY ALL
