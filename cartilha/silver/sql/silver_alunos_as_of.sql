SELECT * EXCLUDE (standing)
FROM student_versions
WHERE timezone('UTC', _ingested_at)::DATE < (SELECT timezone('UTC', max(_ingested_at))::DATE FROM alunos)
QUALIFY standing = min(standing) OVER (PARTITION BY ano, id_aluno)
