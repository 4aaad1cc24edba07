SELECT * FROM gold_indicador_municipio
