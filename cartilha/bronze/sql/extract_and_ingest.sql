SELECT
    'extract' AS run_id, table_name, count(*) FILTER (ano BETWEEN 2023 AND 2030) AS landed_rows,
    0::BIGINT AS rejected_lines, 0::BIGINT AS null_years
FROM source_fields
LEFT JOIN snapshot_rows USING (table_name)
GROUP BY table_name
