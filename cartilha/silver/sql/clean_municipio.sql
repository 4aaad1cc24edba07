-- Every version of every municipal result, typed and normalised.
SELECT
    ano,
    lpad(trim(id_municipio, ' '), 7, '0') AS id_municipio,
    trim(serie, ' ') AS serie,
    trim(rede, ' ') AS rede,
    nullif(nullif(TRY_CAST(regexp_extract(
        replace(COLUMNS('^(taxa|media|proporcao)_'), ',', '.'),
        '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DOUBLE), 'inf'), '-inf'),
    _ingested_at, _run_id, _source
FROM municipio
