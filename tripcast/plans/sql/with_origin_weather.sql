SELECT cod_rota, distancia_rota, tempo_rota, temperatura_origem, condicao_clima_origem FROM weather
