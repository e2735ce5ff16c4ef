SELECT origin, nearby_departures,
       count(*) AS flights, count(*) FILTER (dep_delay >= 15) AS delayed_flights, avg(dep_delay) AS avg_dep_delay
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY origin ORDER BY local_minute RANGE BETWEEN 30 PRECEDING AND 30 FOLLOWING
    ) - 1 AS nearby_departures
    FROM ${scheduled_flights}
)
GROUP BY ALL
