WITH bulk AS ${silver_load}, changes AS ${usable_changes}, flights AS ${merged_flights}
SELECT * FROM ${route_figures} WHERE avg_arr_delay_min IS NOT NULL
