-- The cells of `records` that silver converts, in column order, and whether each is bad.
SELECT *, list_transform(
    [
        {name: 'fl_number', text: fl_number},
        {name: 'crs_dep_time', text: crs_dep_time},
        {name: 'dep_time', text: dep_time},
        {name: 'dep_delay', text: dep_delay},
        {name: 'crs_arr_time', text: crs_arr_time},
        {name: 'arr_time', text: arr_time},
        {name: 'arr_delay', text: arr_delay},
        {name: 'cancelled', text: cancelled},
        {name: 'diverted', text: diverted},
        {name: 'crs_elapsed_time', text: crs_elapsed_time},
        {name: 'elapsed_time', text: elapsed_time},
        {name: 'air_time', text: air_time},
        {name: 'distance', text: distance},
        {name: 'delay_due_carrier', text: delay_due_carrier},
        {name: 'delay_due_weather', text: delay_due_weather},
        {name: 'delay_due_nas', text: delay_due_nas},
        {name: 'delay_due_security', text: delay_due_security},
        {name: 'delay_due_late_aircraft', text: delay_due_late_aircraft}
    ],
    lambda cell: {
        name: cell.name,
        text: cell.text,
        bad: lower(trim(coalesce(cell.text, ''), ' ')) NOT IN ('', 'nan')
            AND NOT regexp_full_match(cell.text, ' *[+-]?[0-9]{1,9} *')
            AND (cell.name IN ('fl_number', 'crs_dep_time', 'crs_arr_time')
                 OR NOT regexp_full_match(cell.text, ' *[+-]?[0-9]{1,9}[.][0-9]+ *'))
    }
) AS cells
FROM records
