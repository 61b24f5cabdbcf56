-- For each trip: every routable group (route columns) paired with every group of the trip
-- (weather columns computed at that group's own endpoints and arrival).
-- The leading comma continues the shared WITH list.
, all_groups AS (
  SELECT t.*, g.distancia_rota, g.tempo_rota,
         g.origem_latitude, g.origem_longitude, g.destino_latitude, g.destino_longitude,
         t.data_rota + to_minutes(g.tempo_rota) AS data_chegada
  FROM trips t
  JOIN groups g ON t.origem_rota = g.origem AND t.destino_rota = g.destino AND t.modo = g.modo
),
b_origin AS (
  SELECT * FROM (
    SELECT b.cod_rota, b.distancia_rota, b.tempo_rota, s.temperatura, s.descricao,
           row_number() OVER (PARTITION BY b.cod_rota, b.distancia_rota, b.tempo_rota
                              ORDER BY abs(s.dt * 1000000 - epoch_us(b.data_rota)), s.slot_pos) AS rn
    FROM all_groups b
    JOIN fc_slots s ON s.latitude = b.origem_latitude AND s.longitude = b.origem_longitude
    WHERE b.data_rota IS NOT NULL) x
  WHERE rn = 1
),
b_destination AS (
  SELECT * FROM (
    SELECT b.cod_rota, b.distancia_rota, b.tempo_rota, s.temperatura, s.descricao,
           row_number() OVER (PARTITION BY b.cod_rota, b.distancia_rota, b.tempo_rota
                              ORDER BY abs(s.dt * 1000000 - epoch_us(b.data_chegada)), s.slot_pos) AS rn
    FROM all_groups b
    JOIN fc_slots s ON s.latitude = b.destino_latitude AND s.longitude = b.destino_longitude
    WHERE b.data_chegada IS NOT NULL) x
  WHERE rn = 1
),
b_weather AS (
  SELECT b.cod_rota,
         o.temperatura AS temperatura_origem, coalesce(tro.traducao, o.descricao) AS condicao_clima_origem,
         d.temperatura AS temperatura_destino, coalesce(trd.traducao, d.descricao) AS condicao_clima_destino
  FROM all_groups b
  LEFT JOIN b_origin o ON o.cod_rota = b.cod_rota AND o.distancia_rota IS NOT DISTINCT FROM b.distancia_rota
                      AND o.tempo_rota IS NOT DISTINCT FROM b.tempo_rota
  LEFT JOIN b_destination d ON d.cod_rota = b.cod_rota AND d.distancia_rota IS NOT DISTINCT FROM b.distancia_rota
                           AND d.tempo_rota IS NOT DISTINCT FROM b.tempo_rota
  LEFT JOIN translations tro ON tro.descricao = o.descricao
  LEFT JOIN translations trd ON trd.descricao = d.descricao
)
SELECT a.cod_pessoa, a.cod_rota, a.nome, a.sexo, a.idade, a.veiculo_de_preferencia, a.origem_rota, a.destino_rota,
       a.data_rota AS data_partida, a.finalidade_rota, a.origem_latitude, a.origem_longitude,
       a.destino_latitude, a.destino_longitude, a.distancia_rota, a.tempo_rota,
       w.temperatura_origem, w.condicao_clima_origem, w.temperatura_destino, w.condicao_clima_destino
FROM all_groups a
JOIN b_weather w ON w.cod_rota = a.cod_rota
WHERE a.distancia_rota IS NOT NULL
