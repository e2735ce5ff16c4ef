WITH sorted AS (
    SELECT airline_code, origin, dest, arr_delay,
           row_number() OVER (PARTITION BY airline_code, origin, dest ORDER BY arr_delay) AS place,
           count(*) OVER (PARTITION BY airline_code, origin, dest) AS flights
    FROM ${silver_load}
    WHERE arr_delay IS NOT NULL
)
SELECT airline_code, origin, dest, flights,
       quantile_cont(arr_delay, 0.5) AS p50,
       quantile_cont(arr_delay, 0.9) AS p90,
       quantile_cont(arr_delay, 0.99) AS p99,
       avg(arr_delay) AS mean_delay,
       avg(arr_delay) FILTER (place > flights // 20 AND place <= flights - flights // 20) AS trimmed_mean
FROM sorted
WHERE flights >= 10
GROUP BY ALL
