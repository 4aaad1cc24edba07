SELECT
    message_id, ano, id_municipio, id_escola, id_aluno, caderno, serie, rede, presenca, preenchimento_caderno,
    alfabetizado, proficiencia, peso_aluno, event_id, event_ts, event_date,
    received_at AS _ingested_at, batch_id AS _run_id
FROM judged_messages
WHERE outcome = 'landed'
