WITH bins (low, high) AS (
    VALUES ('-inf'::DOUBLE, 0::DOUBLE), (0, 15), (15, 60), (60, 180), (180, 'inf'::DOUBLE)
), shares AS (
    SELECT airline_code, date_trunc('month', fl_date)::DATE AS flight_month, low, count(*) AS flights,
           (count(*) FILTER (arr_delay >= low AND arr_delay < high) + 1) / (count(*) + 5) AS share
    FROM ${silver_load}, bins
    WHERE airline_code IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT p.airline_code, p.flight_month, p.flights, q.flights AS previous_flights,
       sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index, stability_index > 0.2 AS drifted
FROM shares p JOIN shares q
  ON p.airline_code = q.airline_code AND p.low = q.low AND p.flight_month = q.flight_month + INTERVAL 1 MONTH
GROUP BY p.airline_code, p.flight_month, p.flights, q.flights
