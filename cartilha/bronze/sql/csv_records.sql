-- Each delivered line with its header and cells as lists. The cells of a broken line are null.
WITH texts AS (SELECT header_line AS line FROM csv_lines UNION SELECT data_line FROM csv_lines),
parsed AS (
    SELECT line, [
        if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] AS cells
    FROM texts
    WHERE regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",\r\n]*))+')
)
SELECT csv_lines.*, head.cells AS header, body.cells
FROM csv_lines
LEFT JOIN parsed AS head ON head.line = header_line
LEFT JOIN parsed AS body ON body.line = data_line AND len(body.cells) = len(head.cells)
