WITH bulk AS ${silver_load},
     changes AS (FROM ${usable_changes} WHERE epoch_us(received_at) < epoch_us(TIMESTAMP '2023-11-01')),
     flights AS ${merged_flights}
SELECT * FROM ${route_figures} WHERE avg_arr_delay_min IS NOT NULL
