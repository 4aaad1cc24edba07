SELECT
    line_id, ano,
    nullif(cells[list_position(header, 'id_municipio')], '') AS id_municipio,
    nullif(cells[list_position(header, 'id_escola')], '') AS id_escola,
    nullif(cells[list_position(header, 'id_aluno')], '') AS id_aluno,
    nullif(cells[list_position(header, 'caderno')], '') AS caderno,
    nullif(cells[list_position(header, 'serie')], '') AS serie,
    nullif(cells[list_position(header, 'rede')], '') AS rede,
    nullif(cells[list_position(header, 'presenca')], '') AS presenca,
    nullif(cells[list_position(header, 'preenchimento_caderno')], '') AS preenchimento_caderno,
    nullif(cells[list_position(header, 'alfabetizado')], '') AS alfabetizado,
    nullif(cells[list_position(header, 'proficiencia')], '') AS proficiencia,
    nullif(cells[list_position(header, 'peso_aluno')], '') AS peso_aluno,
    delivered_at AS _ingested_at, run_id AS _run_id, 'csv:alunos.csv' AS _source
FROM accepted_records
WHERE table_name = 'alunos' AND cells IS NOT NULL
