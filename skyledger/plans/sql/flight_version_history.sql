WITH contents AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (change_id, issued_at, received_at))) AS content FROM ${usable_changes}
), openers AS (
    FROM contents
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY fl_date, airline_code, fl_number, origin, dest ORDER BY issued_at, change_id
    )
)
SELECT fl_date, airline_code, fl_number, origin, dest,
       (row_number() OVER versions)::INTEGER AS version_no,
       change_id,
       issued_at AS valid_from,
       lead(issued_at) OVER versions AS valid_to,
       withdrawn,
       valid_to IS NULL AND NOT withdrawn AS is_current,
       dep_delay, arr_delay, cancelled
FROM openers
WINDOW versions AS (PARTITION BY fl_date, airline_code, fl_number, origin, dest ORDER BY issued_at, change_id)
