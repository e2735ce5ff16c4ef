-- The clean flights, each with `broken`: the list of the consistency rules that it breaks.
SELECT * EXCLUDE (cause_minutes), list_filter([
    if(coalesce(cancelled, 2) NOT IN (0, 1) OR coalesce(diverted, 2) NOT IN (0, 1), 'flag', NULL),
    if(cancelled = 1 AND arr_delay IS NOT NULL, 'cancelled_but_arrived', NULL),
    if(cancelled = 1 AND coalesce(cancellation_code, '') NOT IN ('A', 'B', 'C', 'D'), 'cancellation_code', NULL),
    if(cancelled = 0 AND diverted = 0 AND arr_delay IS NULL, 'delay_missing', NULL),
    if(round(abs(cause_minutes - arr_delay), 9) > 1, 'cause_sum', NULL),
    if(round(abs(arr_delay - dep_delay - elapsed_time + crs_elapsed_time), 9) > 1, 'elapsed', NULL),
    if(crs_dep_time NOT BETWEEN 0 AND 2400 OR crs_dep_time % 100 >= 60
       OR crs_arr_time NOT BETWEEN 0 AND 2400 OR crs_arr_time % 100 >= 60, 'clock', NULL),
    if(distance <= 0, 'distance', NULL)
], lambda rule: rule IS NOT NULL) AS broken
FROM (SELECT *, list_sum(list_value(*COLUMNS('^delay_due_'))) AS cause_minutes FROM ${silver_load})
