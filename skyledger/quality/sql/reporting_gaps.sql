WITH days AS (
    SELECT airline_code, fl_date, count(*) AS flights FROM ${silver_load} WHERE airline_code IS NOT NULL GROUP BY ALL
)
SELECT a.airline_code, a.fl_date + 1 AS gap_start, b.fl_date - 1 AS gap_end,
       (b.fl_date - a.fl_date - 1)::INTEGER AS missing_days, a.flights AS flights_before, b.flights AS flights_after
FROM days a ASOF JOIN days b ON a.airline_code = b.airline_code AND a.fl_date < b.fl_date
WHERE missing_days > 0
