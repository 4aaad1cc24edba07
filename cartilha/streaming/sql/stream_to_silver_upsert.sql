SELECT * EXCLUDE (standing), count(event_id) OVER (PARTITION BY ano, id_aluno) AS deliveries
FROM student_versions
QUALIFY standing = 1 AND deliveries > 0
