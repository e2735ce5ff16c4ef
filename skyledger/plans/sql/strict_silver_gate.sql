WITH records AS (
    FROM flights_raw
    WHERE airline IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      AND regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), bad_texts AS (
    SELECT name, text, count(*) AS cells
    FROM (
        SELECT unnest(cells, recursive := true) FROM ${record_cells}
        UNION ALL
        SELECT 'fl_date', fl_date, try_cast(fl_date AS DATE) IS NULL OR fl_date < '0001' FROM records
    )
    WHERE bad
    GROUP BY ALL
), converted AS (
    SELECT unnest([
        'fl_date', 'fl_number', 'crs_dep_time', 'dep_time', 'dep_delay', 'crs_arr_time', 'arr_time', 'arr_delay',
        'cancelled', 'diverted', 'crs_elapsed_time', 'elapsed_time', 'air_time', 'distance', 'delay_due_carrier',
        'delay_due_weather', 'delay_due_nas', 'delay_due_security', 'delay_due_late_aircraft'
    ]) AS column_name
)
SELECT column_name,
       (SELECT count(*) FROM records) AS checked_rows,
       coalesce(sum(cells), 0)::BIGINT AS bad_cells,
       count(text) AS bad_values,
       first(text ORDER BY cells DESC, text) AS commonest_bad_value,
       NOT EXISTS (FROM bad_texts) AS load_allowed
FROM converted LEFT JOIN bad_texts ON name = column_name
GROUP BY column_name
