-- Every version of every national target statement, typed and normalised.
SELECT
    ano,
    trim(rede, ' ') AS rede,
    nullif(nullif(TRY_CAST(regexp_extract(
        replace(COLUMNS('^(taxa|meta|percentual)_'), ',', '.'),
        '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
    ) AS DOUBLE), 'inf'), '-inf'),
    _ingested_at, _run_id, _source
FROM meta_brasil
