WITH records AS (FROM flights_raw)
SELECT * FROM ${judged_records} WHERE reject_rule IS NOT NULL
