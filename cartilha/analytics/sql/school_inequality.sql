WITH distances AS (
    SELECT
        *,
        score - avg(score) OVER (PARTITION BY ano, sigla_uf) AS from_state,
        score - avg(score) OVER (PARTITION BY ano, id_municipio) AS from_municipality,
        score - avg(score) OVER (PARTITION BY ano, id_municipio, id_escola) AS from_school
    FROM placed_students
    WHERE score IS NOT NULL AND id_municipio IS NOT NULL AND id_escola IS NOT NULL
)
SELECT
    ano, sigla_uf, count(*) AS students, count(DISTINCT id_municipio) AS municipalities,
    count(DISTINCT (id_municipio, id_escola)) AS schools, avg(from_state ** 2) AS var_total,
    avg(from_municipality ** 2) AS var_within_municipality, avg(from_school ** 2) AS var_within_school
FROM distances
GROUP BY ALL
