WITH flights AS ${scheduled_flights}
SELECT c.fl_date, c.airline_code, c.fl_number, c.origin, c.dest, c.crs_dep_time,
       n.airline_code AS next_airline_code, n.fl_number AS next_fl_number,
       (n.local_minute - c.local_minute)::INTEGER AS wait_minutes
FROM flights c LEFT JOIN flights n
  ON n.origin = c.origin AND n.dest = c.dest AND n.cancelled = 0
 AND n.local_minute BETWEEN c.local_minute + 1 AND c.local_minute + 48 * 60
WHERE c.cancelled = 1
QUALIFY row_number() OVER (
    PARTITION BY c ORDER BY n.local_minute, n.airline_code NULLS FIRST, n.fl_number NULLS FIRST
) = 1
