SELECT row_number() OVER (
           ORDER BY avg_arr_delay_min DESC, airline, airline_code NULLS FIRST, origin, origin_city NULLS FIRST,
                    dest, dest_city NULLS FIRST
       )::INTEGER AS place,
       airline, airline_code, origin, origin_city, dest, dest_city,
       total_flights, avg_arr_delay_min, cancellation_rate_pct
FROM ${gold_route_stats}
QUALIFY place <= 20
