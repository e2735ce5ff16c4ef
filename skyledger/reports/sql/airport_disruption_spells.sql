WITH airport_days AS (
    SELECT origin, fl_date, count(*) AS n, count(*) FILTER (cancelled = 1 OR dep_delay >= 15) AS hit
    FROM ${silver_load}
    GROUP BY ALL
), disrupted AS (
    SELECT d.*
    FROM airport_days d JOIN airport_days b ON b.origin = d.origin AND d.fl_date - b.fl_date BETWEEN 1 AND 28
    WHERE d.hit >= 2
    GROUP BY d.origin, d.fl_date, d.n, d.hit
    HAVING d.hit * sum(b.n) >= 2 * d.n * sum(b.hit)
)
SELECT origin, min(fl_date) AS first_day, max(fl_date) AS last_day, count(*)::INTEGER AS days,
       sum(n)::BIGINT AS flights, sum(hit)::BIGINT AS hit_flights,
       first(fl_date ORDER BY hit DESC, fl_date) AS peak_day
FROM (SELECT *, fl_date - row_number() OVER (PARTITION BY origin ORDER BY fl_date)::INTEGER AS spell FROM disrupted)
GROUP BY origin, spell
