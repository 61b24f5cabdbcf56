SELECT cod_rota, cod_pessoa, data_rota, modo, distancia_rota, tempo_rota,
       origem_latitude, origem_longitude, destino_latitude, destino_longitude
FROM routable
