WITH flights AS (
    SELECT *, coalesce(cancelled = 1, false) AS off FROM ${timed_flights} WHERE crs_elapsed_time > 0
)
SELECT i.airline_code, i.dest AS airport_code,
       count(*) AS connections,
       count(*) FILTER (i.off OR o.off) AS cancelled_connections,
       count(*) FILTER (NOT i.off AND NOT o.off AND o.actual_departure < i.actual_arrival + INTERVAL 30 MINUTE)
           AS missed_connections
FROM flights i JOIN flights o
  ON o.airline_code = i.airline_code AND o.origin = i.dest
 AND o.scheduled_departure BETWEEN i.scheduled_arrival + INTERVAL 45 MINUTE
                               AND i.scheduled_arrival + INTERVAL 180 MINUTE
GROUP BY ALL
