SELECT
    ano, id_aluno, id_municipio, proficiencia, alfabetizado, if(proficiencia >= 743, 'Sim', 'Nao') AS expected,
    _run_id, event_id
FROM silver_alunos
WHERE presenca = 'Presente' AND proficiencia IS NOT NULL AND alfabetizado <> expected
