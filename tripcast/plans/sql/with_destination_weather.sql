SELECT cod_rota, distancia_rota, tempo_rota, temperatura_destino, condicao_clima_destino FROM weather
