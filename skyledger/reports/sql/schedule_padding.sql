WITH flown AS (
    SELECT *, median(elapsed_time) OVER (PARTITION BY origin, dest, year(fl_date)) AS typical_time
    FROM ${silver_load}
    WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND crs_elapsed_time > 0 AND elapsed_time > 0
)
SELECT airline_code, year(fl_date)::INTEGER AS flight_year,
       count(*) AS flights,
       avg(crs_elapsed_time - typical_time) AS avg_padding,
       count(*) FILTER (arr_delay >= 15) AS reported_late,
       count(*) FILTER (dep_delay + elapsed_time - typical_time >= 15) AS unpadded_late,
       count(*) FILTER (dep_delay >= 15 AND arr_delay < 15) AS recovered
FROM flown
GROUP BY ALL
