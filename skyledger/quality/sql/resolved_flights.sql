WITH versions AS (
    SELECT *, 26 - list_count(list_value(UNPACK(COLUMNS(* EXCLUDE (broken))::VARCHAR))) AS gaps,
           airline_code IS NULL OR fl_number IS NULL AS anonymous
    FROM ${judged_flights}
)
SELECT * EXCLUDE (broken, gaps, anonymous),
       if(anonymous, 1, count(*) OVER flight) AS versions,
       len(broken)::INTEGER AS broken_rules
FROM versions
WINDOW flight AS (PARTITION BY fl_date, airline_code, fl_number, origin, dest)
QUALIFY anonymous OR 1 = row_number() OVER (
    flight ORDER BY len(broken), gaps, airline, origin_city NULLS FIRST, dest_city NULLS FIRST,
        crs_dep_time NULLS FIRST, dep_time NULLS FIRST, dep_delay NULLS FIRST, crs_arr_time NULLS FIRST,
        arr_time NULLS FIRST, arr_delay NULLS FIRST, distance NULLS FIRST, crs_elapsed_time NULLS FIRST,
        elapsed_time NULLS FIRST, air_time NULLS FIRST, delay_due_carrier NULLS FIRST, delay_due_weather NULLS FIRST,
        delay_due_nas NULLS FIRST, delay_due_security NULLS FIRST, delay_due_late_aircraft NULLS FIRST,
        cancelled NULLS FIRST, cancellation_code NULLS FIRST, diverted NULLS FIRST
)
