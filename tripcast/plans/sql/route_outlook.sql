, used AS (
  SELECT g.* FROM groups g JOIN requested k ON g.origem = k.origem AND g.destino = k.destino AND g.modo = k.modo
  WHERE g.distancia_rota IS NOT NULL
),
leaving AS (
  SELECT u.*, s.slot_time AS data_partida, s.slot_time + to_minutes(u.tempo_rota) AS data_chegada, s.temperatura AS t, s.descricao AS d
  FROM used u JOIN fc_slots s ON s.latitude = u.origem_latitude AND s.longitude = u.origem_longitude
  QUALIFY row_number() OVER (PARTITION BY u.origem, u.destino, u.modo, u.distancia_rota, u.tempo_rota, s.slot_time ORDER BY s.slot_pos) = 1
),
reached AS (
  SELECT l.*, s.temperatura AS t2, s.descricao AS d2
  FROM leaving l LEFT JOIN fc_slots s ON s.latitude = l.destino_latitude AND s.longitude = l.destino_longitude AND l.data_chegada IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.origem, l.destino, l.modo, l.distancia_rota, l.tempo_rota, l.data_partida
                             ORDER BY abs(s.dt * 1000000 - epoch_us(l.data_chegada)), s.slot_pos) = 1
)
SELECT origem, destino, modo, distancia_rota, tempo_rota, data_partida, data_chegada, t, coalesce(a.traducao, d), t2, coalesce(b.traducao, d2)
FROM reached LEFT JOIN translations a ON a.descricao = d LEFT JOIN translations b ON b.descricao = d2
