-- Every inbox message with its event fields, its fault under the widened schema and its outcome.
WITH lenient AS (
    SELECT *, if(json_valid(payload), payload, 'null') AS json FROM alunos_inbox
),
-- The JSON functions also take NaN, infinities and trailing commas, which are looked for outside the strings.
objects AS (
    SELECT * EXCLUDE (json), if(
        json_type(json) = 'OBJECT'
            AND list_unique(json_keys(json)) = len(json_keys(json))
            AND NOT regexp_matches(regexp_replace(json, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'),
        json,
        NULL
    ) AS body
    FROM lenient
),
fields AS (
    SELECT
        *,
        TRY_CAST(body ->> 'ano' AS INTEGER) AS ano,
        body ->> 'id_municipio' AS id_municipio,
        body ->> 'id_escola' AS id_escola,
        body ->> 'id_aluno' AS id_aluno,
        body ->> 'caderno' AS caderno,
        body ->> 'serie' AS serie,
        body ->> 'rede' AS rede,
        body ->> 'presenca' AS presenca,
        body ->> 'preenchimento_caderno' AS preenchimento_caderno,
        body ->> 'alfabetizado' AS alfabetizado,
        TRY_CAST(body ->> 'proficiencia' AS DOUBLE) AS proficiencia,
        TRY_CAST(body ->> 'peso_aluno' AS DOUBLE) AS peso_aluno,
        body ->> 'event_id' AS event_id,
        TRY_CAST(regexp_extract(
            upper(body ->> 'event_ts'),
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)$'
        ) AS TIMESTAMPTZ) AS event_ts,
        TRY_CAST(regexp_extract(body ->> 'event_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS event_date,
        json_type(body, 'ano') AS year_kind,
        json_type(body, ['proficiencia', 'peso_aluno']) AS number_kinds,
        json_type(body, ['id_municipio', 'id_aluno', 'event_id', 'event_ts', 'event_date']) AS required_kinds,
        json_type(body, ['id_escola', 'caderno', 'serie', 'rede', 'presenca', 'preenchimento_caderno', 'alfabetizado'])
            AS optional_kinds
    FROM objects
),
faults AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(payload, '[[:space:]]*') THEN 'blank'
            WHEN body IS NULL THEN 'malformed'
            WHEN list_contains([coalesce(kind, 'NULL') FOR kind IN required_kinds || [year_kind]], 'NULL')
                THEN 'null_required'
            WHEN ano IS NULL OR event_ts IS NULL OR event_date IS NULL OR isinf(proficiencia) OR isinf(peso_aluno)
                OR year_kind NOT IN ('BIGINT', 'UBIGINT')
                OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], number_kinds)
                OR NOT list_has_all(['VARCHAR', 'NULL'], required_kinds || optional_kinds) THEN 'bad_type'
        END AS widened_fault,
        CASE
            WHEN body IS NULL THEN widened_fault
            WHEN list_count([year_kind] || number_kinds || required_kinds || optional_kinds) < 15 THEN 'missing_field'
            WHEN len(json_keys(body)) > 15 THEN 'unknown_field'
            ELSE widened_fault
        END AS fault
    FROM fields
)
SELECT *, coalesce(
    fault,
    if(message_id = min(message_id) OVER (PARTITION BY batch_id, event_id, fault), 'landed', 'duplicate_event_id')
) AS outcome
FROM faults
