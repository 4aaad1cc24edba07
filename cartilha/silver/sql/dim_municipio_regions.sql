-- Brazil's five regions and the codes of their states.
WITH regions (regiao, states) AS (
    VALUES
        ('Norte', ['AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO']),
        ('Nordeste', ['AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE']),
        ('Centro-Oeste', ['DF', 'GO', 'MS', 'MT']),
        ('Sudeste', ['ES', 'MG', 'RJ', 'SP']),
        ('Sul', ['PR', 'RS', 'SC'])
)
SELECT id_municipio, nome_municipio, sigla_uf, known.regiao
FROM dim_municipio
LEFT JOIN (SELECT regiao, unnest(states) AS sigla_uf FROM regions) AS known USING (sigla_uf)
