SELECT
    ano, sigla_uf, rede,
    count(*) FILTER (status_meta = 'ATINGIDA') AS atingida,
    count(*) FILTER (status_meta = 'ATENCAO') AS atencao,
    count(*) FILTER (status_meta = 'CRITICO') AS critico,
    count(*) FILTER (status_meta = 'SEM_META') AS sem_meta,
    100 * atingida / nullif(count(*) - sem_meta, 0) AS met_pct,
    min(gap_meta_pp) AS worst_gap_pp
FROM gold_indicador_municipio
GROUP BY ano, sigla_uf, rede
