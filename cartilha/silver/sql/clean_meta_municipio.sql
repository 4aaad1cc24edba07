-- Every version of every municipal target statement, typed and normalised.
SELECT
    ano,
    lpad(trim(id_municipio, ' '), 7, '0') AS id_municipio,
    trim(rede, ' ') AS rede,
    nullif(nullif(TRY_CAST(regexp_extract(
        replace(COLUMNS('^(taxa|meta)_'), ',', '.'),
        '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DOUBLE), 'inf'), '-inf'),
    TRY_CAST(round(TRY_CAST(regexp_extract(
        nivel_alfabetizacao, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DOUBLE)) AS INTEGER) AS nivel_alfabetizacao,
    nullif(nullif(TRY_CAST(regexp_extract(
        replace(COLUMNS('^percentual_'), ',', '.'),
        '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DOUBLE), 'inf'), '-inf'),
    _ingested_at, _run_id, _source
FROM meta_municipio
