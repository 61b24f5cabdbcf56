SELECT CAST(data_partida AS DATE) AS dia, condicao_clima_origem, count(DISTINCT cod_rota) AS viagens,
       avg(temperatura_origem) AS temperatura_media
FROM enriched WHERE data_partida IS NOT NULL
GROUP BY CAST(data_partida AS DATE), condicao_clima_origem
