SELECT table_name, ano, count(*) AS row_count FROM gold_keys GROUP BY ALL
