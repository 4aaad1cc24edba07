WITH timeline AS (
    SELECT
        ano, id_aluno, _ingested_at AS valid_from,
        struct_pack(
            id_municipio, id_escola, caderno, serie, rede, presenca, preenchimento_caderno, alfabetizado,
            proficiencia, peso_aluno
        ) AS fields
    FROM student_versions
    WHERE ano IS NOT NULL AND id_aluno <> ''
    QUALIFY standing = min(standing) OVER (PARTITION BY ano, id_aluno, _ingested_at)
),
openings AS (
    SELECT * FROM timeline
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY ano, id_aluno ORDER BY valid_from)
)
SELECT
    ano, id_aluno, (row_number() OVER student)::INTEGER AS version_no,
    valid_from, lead(valid_from) OVER student AS valid_to, unnest(fields)
FROM openings
WINDOW student AS (PARTITION BY ano, id_aluno ORDER BY valid_from)
