SELECT cod_rota, distancia_rota, tempo_rota,
       gap_origem / 1000000.0 AS gap_origem_s, gap_destino / 1000000.0 AS gap_destino_s
FROM weather
