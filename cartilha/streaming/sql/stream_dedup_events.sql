SELECT
    * EXCLUDE (_source),
    count(*) OVER (PARTITION BY event_id) AS deliveries,
    max(_ingested_at) OVER (PARTITION BY event_id) AS last_ingested_at
FROM alunos_stream
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY
        _ingested_at, _run_id, ano, id_municipio, id_escola NULLS FIRST, id_aluno, caderno NULLS FIRST,
        serie NULLS FIRST, rede NULLS FIRST, presenca NULLS FIRST, preenchimento_caderno NULLS FIRST,
        alfabetizado NULLS FIRST, proficiencia NULLS FIRST, peso_aluno NULLS FIRST, event_ts, event_date
) = 1
