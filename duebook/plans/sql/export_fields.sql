-- Every export line with its unquoted fields. A header loses its byte-order mark.
SELECT file_name, line_no,
    if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line,
    regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
    [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM ap_export_lines
