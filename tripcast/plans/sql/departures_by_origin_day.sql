SELECT origem_rota, CAST(data_rota AS DATE) AS dia, count(*) AS viagens, count(DISTINCT cod_pessoa) AS viajantes
FROM rotas WHERE data_rota IS NOT NULL
GROUP BY origem_rota, CAST(data_rota AS DATE)
