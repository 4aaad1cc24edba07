WITH RECURSIVE municipalities AS (
    SELECT ano, id_municipio, count(*) AS students, avg(score) AS raw_mean, count(*) * var_pop(score) AS squares
    FROM placed_students
    WHERE COLUMNS(['ano', 'id_municipio', 'score']) IS NOT NULL
    GROUP BY ALL
),
fitting AS (
    SELECT
        0 AS step, ano, id_municipio, students, raw_mean, raw_mean AS estimate,
        nullif(sum(squares) OVER (PARTITION BY ano), 0) / sum(students - 1) OVER (PARTITION BY ano) AS noise,
        avg(raw_mean) OVER (PARTITION BY ano) AS centre,
        var_pop(raw_mean) OVER (PARTITION BY ano) AS spread
    FROM municipalities
    UNION ALL
    SELECT
        step + 1, ano, id_municipio, students, raw_mean, pulled, noise,
        avg(pulled) OVER (PARTITION BY ano),
        var_pop(pulled) OVER (PARTITION BY ano) + avg(trust * noise / students) OVER (PARTITION BY ano)
    FROM (
        SELECT *, spread / (spread + noise / students) AS trust, centre + trust * (raw_mean - centre) AS pulled
        FROM fitting
        WHERE step < 20
    )
)
SELECT ano, id_municipio, students, raw_mean, coalesce(estimate, raw_mean) AS shrunk_mean FROM fitting WHERE step = 20
