SELECT cod_rota, distancia_rota, tempo_rota, temperatura_origem, condicao_clima_origem,
       temperatura_destino, condicao_clima_destino
FROM weather
