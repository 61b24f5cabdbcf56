SELECT cod_rota, distancia_rota, tempo_rota, data_rota AS data_partida, data_chegada FROM routable
