-- The clean flights with their four UTC instants.
SELECT f.*,
       CASE WHEN crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
            THEN fl_date + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100 - utc_offset_min)
       END AS scheduled_departure,
       scheduled_departure + to_minutes(round(crs_elapsed_time)::BIGINT) AS scheduled_arrival,
       scheduled_departure + to_minutes(round(dep_delay)::BIGINT) AS actual_departure,
       scheduled_arrival + to_minutes(round(arr_delay)::BIGINT) AS actual_arrival
FROM ${silver_load} f LEFT JOIN airports ON airport_code = origin
