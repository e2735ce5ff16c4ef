WITH flagged AS (
    SELECT *, regexp_full_match(cancelled, ' *[+-]?[0-9]{1,9}([.][0-9]+)? *')
              AND try_cast(cancelled AS DOUBLE) = 1 AS on_cancelled
    FROM flights_raw
), cells AS (
    SELECT *, true AS present FROM flagged UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (on_cancelled)))
)
SELECT column_name,
       count(present) AS total_rows,
       count(present) - count(text) AS null_cells,
       count(*) FILTER (text = 'NaN') AS nan_cells,
       count(*) FILTER (text <> 'NaN' AND lower(trim(text, ' ')) = 'nan') AS other_nan_cells,
       count(*) FILTER (trim(text, ' ') = '') AS blank_cells,
       count(*) FILTER (lower(trim(text, ' ')) NOT IN ('', 'nan')) AS value_cells,
       count(*) FILTER (text = 'NaN' AND on_cancelled) AS nan_on_cancelled
FROM (DESCRIBE flights_raw) LEFT JOIN cells USING (column_name)
GROUP BY column_name
