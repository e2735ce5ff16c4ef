WITH flights AS (
    SELECT *, date_trunc('month', fl_date)::DATE AS flight_month FROM ${silver_load}
), mentioned AS (
    SELECT 'airline' AS kind, airline_code AS code, airline AS name, flight_month FROM flights
    UNION ALL SELECT 'airport', origin, origin_city, flight_month FROM flights
    UNION ALL SELECT 'airport', dest, dest_city, flight_month FROM flights
), seen AS (
    SELECT kind, code, name, flight_month, count(*) AS mentions
    FROM mentioned
    WHERE code IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
), leaders AS (
    FROM seen
    QUALIFY row_number() OVER (PARTITION BY kind, code, flight_month ORDER BY mentions DESC, name) = 1 AND mentions >= 3
), named AS (
    SELECT *, coalesce(
        (SELECT arg_max(name, flight_month) FROM leaders
         WHERE kind = s.kind AND code = s.code AND flight_month <= s.flight_month),
        (SELECT arg_min(name, flight_month) FROM leaders WHERE kind = s.kind AND code = s.code),
        (SELECT name FROM seen WHERE kind = s.kind AND code = s.code
         GROUP BY name ORDER BY sum(mentions) DESC, name LIMIT 1)
    ) AS period_name
    FROM seen s
), months AS (
    SELECT kind, code, period_name AS name, flight_month,
           sum(if(named.name = period_name, mentions, 0)) AS mentions,
           sum(if(named.name = period_name, 0, mentions)) AS others
    FROM named
    GROUP BY kind, code, period_name, flight_month
), periods AS (
    SELECT kind, code, name, min(flight_month) AS first_month, max(flight_month) AS last_month,
           sum(mentions)::BIGINT AS mentions, sum(others)::BIGINT AS other_mentions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY kind, code ORDER BY flight_month)
                  - row_number() OVER (PARTITION BY kind, code, name ORDER BY flight_month) AS run
        FROM months
    )
    GROUP BY kind, code, name, run
)
SELECT kind, code, (row_number() OVER (PARTITION BY kind, code ORDER BY first_month))::INTEGER AS version_no, name,
       first_month, last_month, last_month = max(last_month) OVER (PARTITION BY kind, code) AS is_current,
       mentions, other_mentions
FROM periods
