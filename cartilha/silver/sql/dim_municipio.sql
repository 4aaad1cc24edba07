WITH clean AS (
    SELECT
        lpad(trim(id_municipio, ' '), 7, '0') AS id_municipio,
        trim(nome_municipio, ' ') AS nome_municipio,
        upper(trim(sigla_uf, ' ')) AS sigla_uf,
        trim(COLUMNS(['nome_uf', 'regiao']), ' ')
    FROM municipios_referencia
)
SELECT DISTINCT ON (id_municipio) *
FROM clean
ORDER BY id_municipio, nome_municipio DESC, sigla_uf DESC, nome_uf DESC, regiao DESC
