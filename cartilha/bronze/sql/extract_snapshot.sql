SELECT
    table_name, ano, count(texts) AS row_count,
    coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS char_count
FROM (SELECT table_name, unnest([2023, 2024]) AS ano FROM source_fields)
LEFT JOIN snapshot_rows USING (table_name, ano)
GROUP BY ALL
