WITH records AS (
    FROM flights_raw
), typed AS (
    SELECT flight.*, flight, struct_pack(*COLUMNS(* EXCLUDE (flight))) AS raw FROM ${typed_records}
), repeated AS (
    SELECT fl_date, airline_code, fl_number, origin, dest,
           count(*) AS row_count, count(DISTINCT raw) AS raw_versions, count(DISTINCT flight) AS typed_versions,
           count(DISTINCT [COLUMNS(* EXCLUDE (fl_date, airline_code, fl_number, origin, dest, flight, raw))])
               AS "values_of_\0"
    FROM typed
    GROUP BY fl_date, airline_code, fl_number, origin, dest
    HAVING count(*) > 1
)
SELECT fl_date, airline_code, fl_number, origin, dest, row_count, raw_versions, typed_versions,
       CASE WHEN raw_versions = 1 THEN 'exact' WHEN typed_versions > 1 THEN 'conflict' ELSE 'cosmetic' END AS kind,
       coalesce(string_agg(replace(name, 'values_of_', ''), ',' ORDER BY name) FILTER (different > 1), '')
           AS differing_columns
FROM repeated UNPIVOT (different FOR name IN (COLUMNS('^values_of_')))
GROUP BY ALL
