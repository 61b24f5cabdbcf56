SELECT veiculo_de_preferencia, finalidade_rota, condicao_clima_origem,
       count(DISTINCT cod_rota) AS viagens, count(*) AS linhas,
       avg(distancia_rota) AS distancia_media, avg(tempo_rota) AS tempo_medio,
       avg(temperatura_origem) AS temperatura_origem_media, avg(temperatura_destino) AS temperatura_destino_media
FROM enriched GROUP BY veiculo_de_preferencia, finalidade_rota, condicao_clima_origem
