SELECT table_name, ano, unit, serie, rede, column_name, value, _run_id AS run_id
FROM published_rows UNPIVOT (value FOR column_name IN (COLUMNS('^(taxa|meta|percentual)_')))
WHERE value < 0 OR value > 100
