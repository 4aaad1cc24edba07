SELECT
    table_name, ano, unit, serie, rede,
    list_reduce([coalesce(share, 0) FOR share IN levels], lambda total, share: total + share) AS level_sum,
    (9 - list_count(levels))::INTEGER AS null_levels
FROM (SELECT *, list_value(*COLUMNS('^proporcao_')) AS levels FROM published_rows)
WHERE table_name IN ('uf', 'municipio') AND abs(level_sum - 100) > 0.5
