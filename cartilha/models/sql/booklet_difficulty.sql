WITH RECURSIVE fitting AS (
    SELECT 0 AS step, ano, id_escola, caderno, score, 0::DOUBLE AS term
    FROM placed_students
    WHERE COLUMNS(['ano', 'id_escola', 'caderno', 'score']) IS NOT NULL
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step, avg(score - term) OVER (PARTITION BY ano, if(step % 2 = 0, id_escola, caderno)) AS term
    )
    FROM fitting
    WHERE step < 20
)
SELECT ano, caderno, count(*) AS students, avg(score) AS raw_mean, avg(year_mean + term) AS adjusted_mean
FROM (SELECT *, avg(score) OVER (PARTITION BY ano) AS year_mean FROM fitting WHERE step = 20)
GROUP BY ALL
