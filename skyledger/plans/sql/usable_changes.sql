-- Each usable change once, typed.
WITH records AS (FROM flight_changes)
SELECT DISTINCT flight.*, change_id, issued_at, received_at, withdrawn FROM ${typed_records}
