-- Each delivered line split into `fields`, with its `place` in the file and the file's header.
WITH placed AS (
    SELECT file_name, line_text, regexp_replace(line_text, '\r$', '') AS line,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
    FROM flight_csv_lines
), split AS (
    SELECT *, regexp_replace(line, '^\x{FEFF}', '') AS bare_line, trim(line, ' ') = '' AS blank, list_transform(
        regexp_extract_all(',' || if(place = 1, bare_line, line), ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda field: if(regexp_full_match(field, '"(?:[^"]|"")*"?'),
                         replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
                         field)
    ) AS fields
    FROM placed
), headers AS (
    SELECT file_name, bare_line AS header, list_transform(fields, lambda name: lower(name)) AS header_names
    FROM split
    WHERE place = 1
)
SELECT *, header_names = declared_names AS header_ok
FROM split JOIN headers USING (file_name), (SELECT list(column_name) AS declared_names FROM (DESCRIBE flights_raw))
