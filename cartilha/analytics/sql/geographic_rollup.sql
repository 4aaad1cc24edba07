SELECT
    ano, CASE grouping(regiao, sigla_uf) WHEN 0 THEN 'uf' WHEN 1 THEN 'regiao' ELSE 'brasil' END AS level,
    regiao, sigla_uf, count(*) AS students, count(*) FILTER (presenca = 'Presente') AS present,
    count(DISTINCT id_municipio) AS municipalities,
    100 * sum(if(score >= 743, weight, 0 * weight)) / sum(weight) AS weighted_rate,
    sum(weight * score) / sum(weight) AS weighted_mean
FROM placed_students
GROUP BY ano, ROLLUP (regiao, sigla_uf)
