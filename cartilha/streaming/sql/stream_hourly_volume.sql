WITH events AS (
    SELECT
        to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS hour_start,
        lpad(trim(id_municipio, ' '), 7, '0') AS id_municipio,
        lower(trim(presenca, ' ')) IN ('presente', 'sim', '1', 'true') AS attended,
        lower(trim(alfabetizado, ' ')) IN ('sim', 's', '1', 'true') AS reads,
        proficiencia
    FROM stream_dedup_events
)
SELECT
    hour_start, sigla_uf, count(*) AS events,
    count(*) FILTER (attended) AS present, count(*) FILTER (reads) AS literate,
    avg(proficiencia) FILTER (attended AND isfinite(proficiencia)) AS mean_score
FROM events
LEFT JOIN dim_municipio USING (id_municipio)
GROUP BY ALL
