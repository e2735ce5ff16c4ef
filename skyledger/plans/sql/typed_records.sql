-- The kept rows of `records` with `flight`, a struct of their typed columns. Repeats stay.
SELECT * EXCLUDE (reject_rule, reject_column), {
    fl_date: try_cast(fl_date AS DATE),
    airline: airline,
    airline_code: airline_code,
    fl_number: try_cast(fl_number AS INTEGER),
    origin: origin,
    origin_city: origin_city,
    dest: dest,
    dest_city: dest_city,
    crs_dep_time: try_cast(crs_dep_time AS INTEGER),
    dep_time: nullif(try_cast(dep_time AS DOUBLE), 'NaN'),
    dep_delay: nullif(try_cast(dep_delay AS DOUBLE), 'NaN'),
    crs_arr_time: try_cast(crs_arr_time AS INTEGER),
    arr_time: nullif(try_cast(arr_time AS DOUBLE), 'NaN'),
    arr_delay: nullif(try_cast(arr_delay AS DOUBLE), 'NaN'),
    distance: nullif(try_cast(distance AS DOUBLE), 'NaN'),
    crs_elapsed_time: nullif(try_cast(crs_elapsed_time AS DOUBLE), 'NaN'),
    elapsed_time: nullif(try_cast(elapsed_time AS DOUBLE), 'NaN'),
    air_time: nullif(try_cast(air_time AS DOUBLE), 'NaN'),
    delay_due_carrier: nullif(try_cast(delay_due_carrier AS DOUBLE), 'NaN'),
    delay_due_weather: nullif(try_cast(delay_due_weather AS DOUBLE), 'NaN'),
    delay_due_nas: nullif(try_cast(delay_due_nas AS DOUBLE), 'NaN'),
    delay_due_security: nullif(try_cast(delay_due_security AS DOUBLE), 'NaN'),
    delay_due_late_aircraft: nullif(try_cast(delay_due_late_aircraft AS DOUBLE), 'NaN'),
    cancelled: nullif(try_cast(cancelled AS DOUBLE), 'NaN'),
    cancellation_code: cancellation_code,
    diverted: nullif(try_cast(diverted AS DOUBLE), 'NaN')
} AS flight
FROM ${judged_records}
WHERE reject_rule IS NULL
