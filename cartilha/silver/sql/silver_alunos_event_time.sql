SELECT * EXCLUDE (standing, _ingested_at, _run_id, _source), coalesce(event_ts, _ingested_at) AS effective_at
FROM student_versions
QUALIFY row_number() OVER (
    PARTITION BY ano, id_aluno
    ORDER BY
        effective_at DESC, _run_id DESC, event_ts DESC, event_id DESC, id_municipio DESC, id_escola DESC,
        caderno DESC, serie DESC, rede DESC, presenca DESC, preenchimento_caderno DESC, alfabetizado DESC,
        proficiencia DESC, peso_aluno DESC
) = 1
