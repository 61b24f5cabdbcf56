SELECT t.cod_rota, t.origem_rota, t.destino_rota, t.data_rota, s.step_pos, s.latitude, s.longitude, s.distancia, s.tempo
FROM trips t
LEFT JOIN steps s ON s.origem = t.origem_rota AND s.destino = t.destino_rota AND s.modo = t.modo
