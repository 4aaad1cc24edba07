SELECT
    ano, id_municipio, serie, rede, count(*) AS students, count(weight) AS assessed, sum(weight) AS weight_sum,
    100 * sum(if(score >= 743, weight, 0 * weight)) / sum(weight) AS weighted_rate,
    sum(weight * score) / sum(weight) AS weighted_mean
FROM placed_students
GROUP BY ALL
