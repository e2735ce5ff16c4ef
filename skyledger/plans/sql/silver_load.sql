WITH records AS (FROM flights_raw)
SELECT DISTINCT flight.* FROM ${typed_records}
