-- Every clean version of every student. Within a student, the version that arrived last has standing 1.
WITH typed AS (
    SELECT
        * EXCLUDE (proficiencia, peso_aluno),
        TRY_CAST(regexp_extract(
            replace(COLUMNS(['proficiencia', 'peso_aluno']), ',', '.'),
            '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
        ) AS DOUBLE)
    FROM alunos
    UNION ALL BY NAME
    SELECT * EXCLUDE (event_date) FROM alunos_stream
),
clean AS (
    SELECT
        ano,
        lpad(trim(id_municipio, ' '), 7, '0') AS id_municipio,
        trim(COLUMNS(['id_escola', 'id_aluno', 'caderno', 'serie', 'rede']), ' '),
        if(lower(trim(presenca, ' ')) IN ('presente', 'sim', '1', 'true'), 'Presente', 'Ausente') AS presenca,
        if(lower(trim(preenchimento_caderno, ' ')) IN ('preenchido', 'sim', '1', 'true'),
            'Preenchido', 'Nao preenchido') AS preenchimento_caderno,
        if(lower(trim(alfabetizado, ' ')) IN ('sim', 's', '1', 'true'), 'Sim', 'Nao') AS alfabetizado,
        if(isfinite(proficiencia), proficiencia, NULL) AS proficiencia,
        if(isfinite(peso_aluno), peso_aluno, NULL) AS peso_aluno,
        event_id, event_ts, _ingested_at, _run_id, _source
    FROM typed
)
SELECT *, row_number() OVER (
    PARTITION BY ano, id_aluno
    ORDER BY
        _ingested_at DESC, _run_id DESC, event_ts DESC, event_id DESC, id_municipio DESC, id_escola DESC,
        caderno DESC, serie DESC, rede DESC, presenca DESC, preenchimento_caderno DESC, alfabetizado DESC,
        proficiencia DESC, peso_aluno DESC, _source DESC
) AS standing
FROM clean
