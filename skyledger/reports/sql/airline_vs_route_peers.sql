WITH timed AS (
    SELECT airline_code, [origin, dest, year(fl_date)::VARCHAR] AS market, arr_delay
    FROM ${silver_load}
    WHERE airline_code IS NOT NULL AND arr_delay IS NOT NULL
), own AS (
    SELECT airline_code, market, count(*) AS n, avg(arr_delay) AS own_delay FROM timed GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT avg(arr_delay) FROM timed WHERE timed.market = own.market AND timed.airline_code <> own.airline_code
    ) AS peer_delay
    FROM own
)
SELECT airline_code,
       sum(n)::BIGINT AS flights,
       coalesce(sum(n) FILTER (peer_delay IS NOT NULL), 0)::BIGINT AS compared_flights,
       count(peer_delay) AS shared_markets,
       sum(n * own_delay) FILTER (peer_delay IS NOT NULL) / compared_flights AS own_avg_delay,
       sum(n * peer_delay) / compared_flights AS peer_avg_delay,
       count(*) FILTER (own_delay - peer_delay > 1e-10) AS markets_worse
FROM compared
GROUP BY airline_code
