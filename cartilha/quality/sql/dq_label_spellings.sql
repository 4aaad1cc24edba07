WITH labels AS (
    SELECT false AS sent, presenca, preenchimento_caderno, alfabetizado FROM alunos
    UNION ALL SELECT true, presenca, preenchimento_caderno, alfabetizado FROM alunos_stream
),
-- Each field's own spelling of yes, and its two clean values.
readings (column_name, own_spelling, positive, negative) AS (
    VALUES
        ('presenca', 'presente', 'Presente', 'Ausente'),
        ('preenchimento_caderno', 'preenchido', 'Preenchido', 'Nao preenchido'),
        ('alfabetizado', 's', 'Sim', 'Nao')
)
SELECT
    column_name, raw_value,
    if(lower(trim(raw_value, ' ')) IN (own_spelling, 'sim', '1', 'true'), positive, negative) AS cleaned,
    count(*) FILTER (NOT sent) AS snapshot_rows, count(*) FILTER (sent) AS stream_rows
FROM labels UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (presenca, preenchimento_caderno, alfabetizado))
JOIN readings USING (column_name)
GROUP BY ALL
