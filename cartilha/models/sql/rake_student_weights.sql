WITH RECURSIVE raking AS (
    SELECT
        0 AS step, ano, id_municipio, rede, count(*) AS enrolled, sum(weight) AS base_weight,
        sum(weight) AS raked_weight
    FROM placed_students
    WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IS NOT NULL
    GROUP BY ano, id_municipio, rede
    HAVING count(weight) > 0
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step, raked_weight * sum(enrolled) OVER margin / sum(raked_weight) OVER margin AS raked_weight
    )
    FROM raking
    WHERE step < 20
    WINDOW margin AS (PARTITION BY ano, if(step % 2 = 0, id_municipio, rede))
)
SELECT * EXCLUDE (step), raked_weight / base_weight AS factor FROM raking WHERE step = 20
