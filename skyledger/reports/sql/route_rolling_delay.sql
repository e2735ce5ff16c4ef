SELECT DISTINCT airline_code, origin, dest, fl_date,
       count(*) OVER (PARTITION BY airline_code, origin, dest, fl_date) AS day_flights,
       (count(DISTINCT fl_date) OVER recent)::INTEGER AS period_days,
       count(*) OVER recent AS period_flights,
       round(avg(arr_delay) OVER recent, 10) AS period_avg_delay,
       100 * sum(if(cancelled = 1, 1, 0)) OVER recent / period_flights AS period_cancelled_pct
FROM ${silver_load}
WINDOW recent AS (
    PARTITION BY airline_code, origin, dest ORDER BY fl_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW
)
