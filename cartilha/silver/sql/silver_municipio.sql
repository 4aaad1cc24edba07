SELECT *
FROM clean_municipio
QUALIFY row_number() OVER (
    PARTITION BY ano, id_municipio, serie, rede
    ORDER BY
        _ingested_at DESC, _run_id DESC, taxa_alfabetizacao DESC, media_portugues DESC,
        proporcao_aluno_nivel_0 DESC, proporcao_aluno_nivel_1 DESC, proporcao_aluno_nivel_2 DESC,
        proporcao_aluno_nivel_3 DESC, proporcao_aluno_nivel_4 DESC, proporcao_aluno_nivel_5 DESC,
        proporcao_aluno_nivel_6 DESC, proporcao_aluno_nivel_7 DESC, proporcao_aluno_nivel_8 DESC, _source DESC
) = 1
