WITH series AS (
    SELECT
        id_municipio, serie, rede, max(ano) AS last_year, arg_max(taxa_alfabetizacao, ano) AS last_rate,
        (last_rate - arg_min(taxa_alfabetizacao, ano)) / nullif(last_year - min(ano), 0) AS observed_pace
    FROM usable_results
    WHERE ano BETWEEN 2023 AND 2029
    GROUP BY id_municipio, serie, rede
)
SELECT
    id_municipio, serie, rede, last_year, last_rate, meta AS meta_2030, observed_pace,
    (meta - last_rate) / (2030 - last_year) AS required_pace, observed_pace >= required_pace AS on_track
FROM series
LEFT JOIN (SELECT * FROM municipal_targets WHERE is_latest AND ano_meta = 2030) USING (id_municipio, rede)
