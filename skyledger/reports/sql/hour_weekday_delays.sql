SELECT origin,
       isodow(fl_date + if(crs_dep_time = 2400, 1, 0))::INTEGER AS day_of_week,
       if(crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60, crs_dep_time // 100 % 24, NULL) AS dep_hour,
       count(*) AS flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       avg(dep_delay) AS avg_dep_delay,
       100 * count(*) FILTER (dep_delay >= 15) / nullif(count(dep_delay), 0) AS delayed_pct
FROM ${silver_load}
GROUP BY ALL
