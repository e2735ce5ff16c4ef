WITH per_cause AS (
    SELECT airline_code, year(fl_date)::INTEGER AS flight_year, unnest(causes) AS minutes,
           unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
           unnest([1, 2, 3, 4, 5]) = list_position(causes, list_max(causes)) AS is_main
    FROM (SELECT *, list_value(*COLUMNS('^delay_due_')) AS causes FROM ${silver_load})
    WHERE list_max(causes) > 0
)
SELECT airline_code, flight_year, cause,
       count(*) FILTER (minutes > 0) AS flights_affected,
       coalesce(sum(minutes) FILTER (minutes > 0), 0) AS delay_minutes,
       100 * delay_minutes / sum(delay_minutes) OVER (PARTITION BY airline_code, flight_year) AS share_pct,
       count(*) FILTER (is_main) AS main_cause_flights
FROM per_cause
GROUP BY airline_code, flight_year, cause
