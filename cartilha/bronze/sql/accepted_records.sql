-- The lines of the accepted drops, each with its table and year.
SELECT
    csv_records.*, table_name,
    TRY_CAST(round(TRY_CAST(regexp_extract(
        cells[list_position(header, 'ano')], '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DOUBLE)) AS INTEGER) AS ano
FROM csv_records
JOIN csv_contract_check AS verdict ON verdict.run_id = csv_records.run_id AND file_name = table_name || '.csv'
WHERE drop_accepted
