-- Tolerance of 5400 seconds, the default of the query.
SELECT cod_rota, distancia_rota, tempo_rota,
       CASE WHEN gap_origem <= 5400000000 THEN temperatura_origem END AS temperatura_origem,
       CASE WHEN gap_origem <= 5400000000 THEN condicao_clima_origem END AS condicao_clima_origem,
       CASE WHEN gap_destino <= 5400000000 THEN temperatura_destino END AS temperatura_destino,
       CASE WHEN gap_destino <= 5400000000 THEN condicao_clima_destino END AS condicao_clima_destino
FROM weather
