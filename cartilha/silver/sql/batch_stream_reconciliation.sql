WITH sides AS (
    SELECT * FROM student_versions
    QUALIFY standing = min(standing) OVER (PARTITION BY ano, id_aluno, event_id IS NULL)
)
SELECT
    ano, winner.id_municipio,
    count(*) FILTER (sent.standing IS NULL) AS snapshot_only,
    count(*) FILTER (loaded.standing IS NULL) AS stream_only,
    count(loaded.standing + sent.standing) AS in_both,
    count(*) FILTER (sent.standing < loaded.standing) AS stream_wins,
    count(*) FILTER (sent.alfabetizado <> loaded.alfabetizado) AS label_conflicts,
    count(loaded.standing + sent.standing) FILTER (sent.proficiencia IS DISTINCT FROM loaded.proficiencia)
        AS score_conflicts
FROM silver_alunos AS winner
LEFT JOIN (SELECT * FROM sides WHERE event_id IS NULL) AS loaded USING (ano, id_aluno)
LEFT JOIN (SELECT * FROM sides WHERE event_id IS NOT NULL) AS sent USING (ano, id_aluno)
WHERE ano IS NOT NULL AND id_aluno <> ''
GROUP BY ALL
