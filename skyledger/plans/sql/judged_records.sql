-- Each row of `records` with the first rule that it breaks, null if it is kept.
SELECT * EXCLUDE (cells, fault), fault[1] AS reject_rule, fault[2] AS reject_column
FROM (
    SELECT *, CASE
        WHEN fl_date IS NULL THEN ['null_fl_date', 'fl_date']
        WHEN airline IS NULL THEN ['null_airline', 'airline']
        WHEN origin IS NULL THEN ['null_origin', 'origin']
        WHEN dest IS NULL THEN ['null_dest', 'dest']
        WHEN NOT regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN ['date_shape', 'fl_date']
        WHEN try_cast(fl_date AS DATE) IS NULL OR fl_date < '0001' THEN ['date_invalid', 'fl_date']
        WHEN len(list_filter(cells, lambda cell: cell.bad)) > 0
            THEN ['bad_number', list_filter(cells, lambda cell: cell.bad)[1].name]
    END AS fault
    FROM ${record_cells}
)
