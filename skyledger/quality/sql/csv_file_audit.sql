WITH files AS (
    SELECT file_name, header_ok, len(header_names)::INTEGER AS header_fields,
           count(*) FILTER (place > 1 AND blank) AS blank_lines,
           count(*) FILTER (place > 1 AND NOT blank) AS records,
           count(*) FILTER (NOT blank AND len(fields) < len(header_names)) AS short_records,
           count(*) FILTER (NOT blank AND len(fields) > len(header_names)) AS long_records,
           count(*) FILTER (place > 1 AND NOT blank AND bare_line = header) AS header_repeats,
           string_agg(line_text, chr(10) ORDER BY place) AS content
    FROM ${csv_lines}
    GROUP BY ALL
)
SELECT * EXCLUDE (content), nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of FROM files
