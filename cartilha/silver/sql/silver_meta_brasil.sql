SELECT *
FROM clean_meta_brasil
QUALIFY row_number() OVER (
    PARTITION BY ano, rede
    ORDER BY
        _ingested_at DESC, _run_id DESC, taxa_alfabetizacao DESC, meta_alfabetizacao_2024 DESC,
        meta_alfabetizacao_2025 DESC, meta_alfabetizacao_2026 DESC, meta_alfabetizacao_2027 DESC,
        meta_alfabetizacao_2028 DESC, meta_alfabetizacao_2029 DESC, meta_alfabetizacao_2030 DESC,
        percentual_participacao DESC, _source DESC
) = 1
