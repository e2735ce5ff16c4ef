-- The clean flights with a valid departure clock, and `local_minute`: that departure in minutes since 1970.
SELECT *, (fl_date - DATE '1970-01-01') * 1440 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS local_minute
FROM ${silver_load}
WHERE crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
