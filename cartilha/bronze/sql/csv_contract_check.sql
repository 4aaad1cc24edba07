WITH expected AS (
    SELECT run_id, unnest((SELECT list(table_name) FROM source_fields)) AS table_name
    FROM (SELECT DISTINCT run_id FROM csv_lines)
),
files AS (
    SELECT
        run_id, table_name, count(*) AS lines,
        list_distinct(flatten(list([name FOR name IN fields IF NOT list_contains(coalesce(header, []), name)])))
            AS missing
    FROM csv_records
    JOIN source_fields ON file_name = table_name || '.csv'
    GROUP BY run_id, table_name
)
SELECT
    run_id, table_name, coalesce(lines, 0) AS line_count,
    if(lines > 0, coalesce(array_to_string(list_sort(missing), ','), ''), NULL) AS missing_columns,
    regexp_full_match(run_id, '[A-Za-z0-9_.-]+') AS run_id_valid,
    run_id_valid AND count(*) FILTER (len(missing) = 0) OVER (PARTITION BY run_id) = 6 AS drop_accepted
FROM expected
LEFT JOIN files USING (run_id, table_name)
