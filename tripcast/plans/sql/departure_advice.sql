, span AS (SELECT latitude, longitude, min(slot_time) AS lo, max(slot_time) AS hi FROM fc_slots GROUP BY ALL),
leaving AS (
  SELECT g.*, s.slot_time AS partida, s.slot_time + to_minutes(g.tempo_rota) AS chegada, s.descricao AS d
  FROM groups g JOIN fc_slots s ON s.latitude = g.origem_latitude AND s.longitude = g.origem_longitude
  WHERE g.distancia_rota IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY g.origem, g.destino, g.modo, g.distancia_rota, g.tempo_rota, s.slot_time ORDER BY s.slot_pos) = 1
),
reached AS (
  SELECT l.*, s.descricao AS d2
  FROM leaving l JOIN span p ON p.latitude = l.destino_latitude AND p.longitude = l.destino_longitude AND l.chegada BETWEEN p.lo AND p.hi
  JOIN fc_slots s ON s.latitude = l.destino_latitude AND s.longitude = l.destino_longitude
  QUALIFY row_number() OVER (PARTITION BY l.origem, l.destino, l.modo, l.distancia_rota, l.tempo_rota, l.partida
                             ORDER BY abs(s.dt * 1000000 - epoch_us(l.chegada)), s.slot_pos) = 1
),
good AS (SELECT * FROM reached WHERE NOT regexp_matches(lower(d), 'thunderstorm|heavy|extreme|squall|tornado')
                                 AND NOT regexp_matches(lower(d2), 'thunderstorm|heavy|extreme|squall|tornado')),
bad AS (
  SELECT w.* FROM weather w
  JOIN span o ON o.latitude = w.origem_latitude AND o.longitude = w.origem_longitude AND w.data_rota BETWEEN o.lo AND o.hi
  JOIN span d ON d.latitude = w.destino_latitude AND d.longitude = w.destino_longitude AND w.data_chegada BETWEEN d.lo AND d.hi
  WHERE regexp_matches(lower(concat_ws('|', descricao_origem, descricao_destino)), 'thunderstorm|heavy|extreme|squall|tornado')
)
SELECT b.cod_rota, b.distancia_rota, b.tempo_rota, b.data_rota AS data_partida, b.condicao_clima_origem, b.condicao_clima_destino,
       g.partida AS nova_partida
FROM bad b LEFT JOIN good g ON g.origem = b.origem_rota AND g.destino = b.destino_rota AND g.modo = b.modo
                           AND g.distancia_rota = b.distancia_rota AND g.tempo_rota = b.tempo_rota
QUALIFY row_number() OVER (PARTITION BY b.cod_rota, b.distancia_rota, b.tempo_rota
                           ORDER BY abs(epoch_us(g.partida) - epoch_us(b.data_rota)), g.partida) = 1
