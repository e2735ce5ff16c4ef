SELECT airline_code,
       CASE WHEN cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted'
            WHEN arr_delay IS NULL THEN 'unknown' WHEN arr_delay >= 15 THEN 'late' ELSE 'on_time' END AS status,
       count(*) AS flights,
       count(delay_due_carrier) AS with_carrier,
       count(delay_due_weather) AS with_weather,
       count(delay_due_nas) AS with_nas,
       count(delay_due_security) AS with_security,
       count(delay_due_late_aircraft) AS with_late_aircraft,
       count(*) FILTER (recorded = 0) AS none_recorded,
       count(*) FILTER (recorded = 5) AS all_recorded,
       100 * count(*) FILTER (recorded > 0) / count(*) AS recorded_pct
FROM (SELECT *, list_count(list_value(*COLUMNS('^delay_due_'))) AS recorded FROM ${silver_load})
GROUP BY ALL
