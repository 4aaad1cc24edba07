WITH categories AS (
    SELECT serie, rede FROM published_rows UNION ALL SELECT serie, rede FROM silver_alunos
),
spellings AS (
    SELECT column_name, spelling, count(*) AS row_count
    FROM categories UNPIVOT (spelling FOR column_name IN (serie, rede))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (
    PARTITION BY column_name, lower(regexp_replace(spelling, '[[:space:]]', '', 'g'))
    ORDER BY row_count DESC, spelling DESC
) AS usual_spelling
FROM spellings
QUALIFY spelling <> usual_spelling
