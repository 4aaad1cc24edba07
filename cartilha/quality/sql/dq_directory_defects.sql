WITH entries AS (
    SELECT
        lpad(trim(id_municipio, ' '), 7, '0') AS code,
        count(DISTINCT (trim(nome_municipio, ' '), upper(trim(sigla_uf, ' ')), trim(nome_uf, ' '), trim(regiao, ' ')))
            AS variants
    FROM municipios_referencia
    GROUP BY code
)
SELECT
    listed.id_municipio, listed.nome_municipio, listed.sigla_uf, listed.regiao, variants,
    concat_ws(
        ',',
        if(variants > 1, 'conflicting_entries', NULL),
        if(coalesce(listed.nome_municipio, '') = '', 'no_name', NULL),
        if(derived.regiao IS NULL, 'unknown_state', NULL),
        if(derived.regiao <> coalesce(listed.regiao, ''), 'wrong_region', NULL)
    ) AS defects
FROM dim_municipio AS listed
JOIN dim_municipio_regions AS derived ON derived.id_municipio IS NOT DISTINCT FROM listed.id_municipio
JOIN entries ON code IS NOT DISTINCT FROM listed.id_municipio
WHERE defects <> ''
