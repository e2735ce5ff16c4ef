WITH flights AS ${silver_load}
SELECT row_number() OVER (
           ORDER BY cancellation_rate_pct DESC, airline, airline_code NULLS FIRST, origin, origin_city NULLS FIRST,
                    dest, dest_city NULLS FIRST
       )::INTEGER AS place,
       airline, airline_code, origin, origin_city, dest, dest_city,
       total_flights, total_cancelled, cancellation_rate_pct
FROM ${route_figures}
WHERE total_cancelled IS NOT NULL
QUALIFY place <= 20
