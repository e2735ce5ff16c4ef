WITH months AS (
    SELECT airline_code, date_trunc('month', fl_date)::DATE AS flight_month,
           count(*) AS flights,
           100 * count(*) FILTER (cancelled = 1) / count(*) AS cancelled_pct,
           avg(arr_delay) AS avg_arr_delay,
           100 * count(*) FILTER (arr_delay < 15) / nullif(count(arr_delay), 0) AS on_time_pct
    FROM ${silver_load}
    WHERE airline_code IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.on_time_pct AS previous_month_pct, y.on_time_pct AS previous_year_pct,
       CASE WHEN m.on_time_pct IS NOT NULL THEN (
           SELECT 1 + count(*) FROM months o WHERE o.flight_month = m.flight_month AND o.on_time_pct < m.on_time_pct
       )::INTEGER END AS month_rank
FROM months m
LEFT JOIN months p ON p.airline_code = m.airline_code AND p.flight_month + INTERVAL 1 MONTH = m.flight_month
LEFT JOIN months y ON y.airline_code = m.airline_code AND y.flight_month + INTERVAL 1 YEAR = m.flight_month
