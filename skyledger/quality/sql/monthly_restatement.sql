WITH bulk AS ${silver_load}, usable AS ${usable_changes}, in_time AS (
    FROM usable WHERE timezone('UTC', received_at) < date_trunc('month', fl_date) + INTERVAL 1 MONTH
), states AS (
    SELECT 'closing' AS state, * FROM (WITH changes AS (FROM in_time) FROM ${merged_flights})
    UNION ALL
    SELECT 'final', * FROM (WITH changes AS (FROM usable) FROM ${merged_flights})
), months AS (
    SELECT airline_code, date_trunc('month', fl_date)::DATE AS flight_month,
           count(*) FILTER (change_id NOT IN (SELECT change_id FROM in_time)) AS changes_after_close
    FROM usable
    GROUP BY ALL
)
SELECT m.airline_code, flight_month,
       count(*) FILTER (state = 'closing') AS closing_flights,
       count(*) FILTER (state = 'final') AS final_flights,
       count(*) FILTER (state = 'closing' AND arr_delay >= 15) AS closing_late,
       count(*) FILTER (state = 'final' AND arr_delay >= 15) AS final_late,
       avg(arr_delay) FILTER (state = 'closing') AS closing_avg_delay,
       avg(arr_delay) FILTER (state = 'final') AS final_avg_delay,
       changes_after_close
FROM months m LEFT JOIN states s
  ON s.airline_code IS NOT DISTINCT FROM m.airline_code AND date_trunc('month', s.fl_date) = flight_month
GROUP BY ALL
