WITH flights AS ${silver_load}
SELECT * FROM ${route_figures} WHERE avg_arr_delay_min IS NOT NULL
