-- Route statistics straight from the text of `records`; what cannot be read is null.
WITH flights AS (
    SELECT airline, airline_code, origin, origin_city, dest, dest_city,
           CASE WHEN regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fl_date >= '0001'
                THEN try_cast(fl_date AS DATE) END AS fl_date,
           try_cast(regexp_extract(COLUMNS('_delay$|^delay_due_|^distance$|^cancelled$|^diverted$'),
                                   '^ *([+-]?[0-9]{1,9}([.][0-9]+)?) *$', 1) AS DOUBLE)
    FROM records
    WHERE fl_date IS NOT NULL AND airline IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
)
SELECT * EXCLUDE (total_diverted) REPLACE (round(total_cancelled) AS total_cancelled) FROM ${route_figures}
