SELECT
    run_id, table_name, count(cells) AS landed_rows, count(*) - count(cells) AS rejected_lines,
    count(cells) - count(ano) AS null_years
FROM accepted_records
GROUP BY ALL
