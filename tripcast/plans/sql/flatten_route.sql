SELECT s.origem, s.destino, s.modo, CAST(s.leg_pos AS INTEGER) AS leg_pos, s.step_pos,
       s.latitude, s.longitude, s.distancia, s.tempo
FROM steps s JOIN requested k ON s.origem = k.origem AND s.destino = k.destino AND s.modo = k.modo
