WITH routes AS (
    SELECT airline_code, year(fl_date)::INTEGER AS flight_year, origin, dest,
           count(*) AS delayed_flights, round(sum(arr_delay), 9) AS delay_minutes
    FROM ${silver_load}
    WHERE arr_delay > 0
    GROUP BY ALL
), shares AS (
    SELECT *, 100 * delay_minutes / sum(delay_minutes) OVER (PARTITION BY airline_code, flight_year) AS share_pct
    FROM routes
)
SELECT airline_code, flight_year, (row_number() OVER worst_first)::INTEGER AS place, origin, dest,
       delayed_flights, delay_minutes, share_pct, sum(share_pct) OVER worst_first AS running_share_pct
FROM shares
WINDOW worst_first AS (PARTITION BY airline_code, flight_year ORDER BY delay_minutes DESC, origin, dest)
QUALIFY place <= 3
