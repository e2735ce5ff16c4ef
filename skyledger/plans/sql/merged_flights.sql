-- The rows of `bulk` after the latest of `changes` has replaced or withdrawn each flight.
SELECT *, NULL::BIGINT AS change_id
FROM bulk b
WHERE NOT EXISTS (
    FROM changes c
    WHERE c.fl_date = b.fl_date AND c.origin = b.origin AND c.dest = b.dest
      AND c.airline_code IS NOT DISTINCT FROM b.airline_code AND c.fl_number IS NOT DISTINCT FROM b.fl_number
)
UNION ALL
SELECT * EXCLUDE (issued_at, received_at, withdrawn)
FROM changes
QUALIFY row_number() OVER (
    PARTITION BY fl_date, airline_code, fl_number, origin, dest ORDER BY issued_at DESC, change_id DESC
) = 1 AND NOT withdrawn
