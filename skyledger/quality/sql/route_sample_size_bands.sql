WITH routes AS (
    SELECT count(*) AS size, avg(arr_delay) AS mean_delay
    FROM ${silver_load}
    GROUP BY airline, airline_code, origin, origin_city, dest, dest_city
), bands (size_band, smallest, largest) AS (
    VALUES ('1-9', 1, 9), ('10-49', 10, 49), ('50-99', 50, 99), ('100+', 100, NULL)
)
SELECT size_band,
       count(size) AS route_groups,
       coalesce(sum(size), 0)::BIGINT AS flights,
       count(size) FILTER (mean_delay IS NULL) AS groups_without_delay,
       min(mean_delay) AS lowest_avg_delay,
       max(mean_delay) AS highest_avg_delay,
       stddev_samp(mean_delay) AS stddev_avg_delay
FROM bands LEFT JOIN routes ON size BETWEEN smallest AND coalesce(largest, size)
GROUP BY size_band
