-- Shared definitions for the reference SQL (DuckDB dialect), prepended to
-- every query file.  Written independently of the Spark plan: JSON is walked
-- by index with json_extract, choices use row_number, groups use GROUP BY.
WITH
people AS (
  SELECT cod_pessoa, nome, sexo, idade, veiculo_de_preferencia,
         CASE WHEN veiculo_de_preferencia IN ('Carro', 'Moto') THEN 'driving' ELSE 'transit' END AS modo
  FROM pessoas
),
trips AS (
  SELECT r.cod_rota, r.cod_pessoa, r.origem_rota, r.destino_rota, r.data_rota, r.finalidade_rota,
         p.nome, p.sexo, p.idade, p.veiculo_de_preferencia, p.modo
  FROM rotas r JOIN people p ON r.cod_pessoa = p.cod_pessoa
),
requested AS (
  SELECT DISTINCT origem_rota AS origem, destino_rota AS destino, modo FROM trips
),
dir_chosen AS (
  SELECT origem, destino, modo, id_resposta, obtido_em, payload
  FROM (SELECT *, row_number() OVER (PARTITION BY origem, destino, modo
                                     ORDER BY obtido_em DESC, id_resposta DESC) AS rn
        FROM directions_raw WHERE erro IS NULL) x
  WHERE rn = 1
),
dir_lookup AS (
  SELECT k.origem, k.destino, k.modo, c.id_resposta, c.obtido_em, c.payload
  FROM requested k
  LEFT JOIN dir_chosen c ON k.origem = c.origem AND k.destino = c.destino AND k.modo = c.modo
),
dir_array AS (
  SELECT origem, destino, modo, payload FROM dir_chosen
  WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'ARRAY'
),
first_legs AS (
  SELECT origem, destino, modo, leg_pos,
         json_extract(payload, '$[0].legs[' || leg_pos || ']') AS leg
  FROM (SELECT origem, destino, modo, payload,
               unnest(range(CAST(coalesce(json_array_length(json_extract(payload, '$[0].legs')), 0) AS BIGINT))) AS leg_pos
        FROM dir_array) x
),
leg_measures AS (
  SELECT origem, destino, modo, leg_pos, leg,
         TRY_CAST(replace(regexp_replace(json_extract_string(leg, '$.distance.text'), '[^0-9,]', '', 'g'), ',', '.') AS DOUBLE) AS distancia,
         CASE WHEN json_extract_string(leg, '$.duration.text') IS NOT NULL THEN
           CAST(coalesce(list_sum(list_transform(
             regexp_extract_all(json_extract_string(leg, '$.duration.text'), '([0-9]+)[\s\p{Z}\x0B\x85]*(dia|hora|minuto)', 0),
             lambda m: CAST(regexp_extract(m, '^([0-9]+)', 1) AS BIGINT) *
                       CASE WHEN suffix(m, 'dia') THEN 1440 WHEN suffix(m, 'hora') THEN 60 ELSE 1 END)), 0) AS INTEGER)
         END AS tempo
  FROM first_legs
),
steps AS (
  SELECT origem, destino, modo, leg_pos,
         CAST(row_number() OVER (PARTITION BY origem, destino, modo ORDER BY leg_pos, s) - 1 AS INTEGER) AS step_pos,
         CAST(json_extract_string(leg, '$.steps[' || s || '].start_location.lat') AS DOUBLE) AS latitude,
         CAST(json_extract_string(leg, '$.steps[' || s || '].start_location.lng') AS DOUBLE) AS longitude,
         distancia, tempo
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(json_extract(leg, '$.steps')), 0) AS BIGINT))) AS s
        FROM leg_measures) x
),
groups AS (
  SELECT origem, destino, modo, distancia AS distancia_rota, tempo AS tempo_rota,
         arg_min(latitude, step_pos) AS origem_latitude, arg_min(longitude, step_pos) AS origem_longitude,
         arg_max(latitude, step_pos) AS destino_latitude, arg_max(longitude, step_pos) AS destino_longitude
  FROM steps GROUP BY origem, destino, modo, distancia, tempo
),
summary AS (
  SELECT t.cod_rota, t.data_rota, g.distancia_rota, g.tempo_rota,
         g.origem_latitude, g.origem_longitude, g.destino_latitude, g.destino_longitude
  FROM trips t
  LEFT JOIN groups g ON t.origem_rota = g.origem AND t.destino_rota = g.destino AND t.modo = g.modo
),
routable AS (
  SELECT t.*, g.distancia_rota, g.tempo_rota,
         g.origem_latitude, g.origem_longitude, g.destino_latitude, g.destino_longitude,
         t.data_rota + to_minutes(g.tempo_rota) AS data_chegada
  FROM trips t
  JOIN groups g ON t.origem_rota = g.origem AND t.destino_rota = g.destino AND t.modo = g.modo
  WHERE g.distancia_rota IS NOT NULL
),
points AS (
  SELECT DISTINCT latitude, longitude FROM (
    SELECT origem_latitude AS latitude, origem_longitude AS longitude FROM routable
    UNION ALL
    SELECT destino_latitude, destino_longitude FROM routable) x
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
fc_chosen AS (
  SELECT latitude, longitude, id_resposta, obtido_em, payload
  FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude
                                     ORDER BY obtido_em DESC, id_resposta DESC) AS rn
        FROM forecast_raw WHERE erro IS NULL) x
  WHERE rn = 1
),
fc_lookup AS (
  SELECT p.latitude, p.longitude, c.id_resposta, c.obtido_em, c.payload
  FROM points p LEFT JOIN fc_chosen c ON p.latitude = c.latitude AND p.longitude = c.longitude
),
fc_slots AS (
  SELECT latitude, longitude, CAST(slot_pos AS INTEGER) AS slot_pos, dt,
         make_timestamp(dt * 1000000) AS slot_time, temperatura, descricao
  FROM (SELECT latitude, longitude, slot_pos,
               TRY_CAST(json_extract_string(payload, '$.list[' || slot_pos || '].dt') AS BIGINT) AS dt,
               TRY_CAST(json_extract_string(payload, '$.list[' || slot_pos || '].main.temp') AS DOUBLE) AS temperatura,
               json_extract_string(payload, '$.list[' || slot_pos || '].weather[0].description') AS descricao
        FROM (SELECT latitude, longitude, payload,
                     unnest(range(CAST(coalesce(json_array_length(json_extract(payload, '$.list')), 0) AS BIGINT))) AS slot_pos
              FROM fc_chosen
              WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT') y) x
  WHERE dt IS NOT NULL
),
pick_origin AS (
  SELECT * FROM (
    SELECT r.cod_rota, r.distancia_rota, r.tempo_rota, s.slot_pos, s.slot_time, s.temperatura, s.descricao,
           abs(s.dt * 1000000 - epoch_us(r.data_rota)) AS gap,
           row_number() OVER (PARTITION BY r.cod_rota, r.distancia_rota, r.tempo_rota
                              ORDER BY abs(s.dt * 1000000 - epoch_us(r.data_rota)), s.slot_pos) AS rn
    FROM routable r
    JOIN fc_slots s ON s.latitude = r.origem_latitude AND s.longitude = r.origem_longitude
    WHERE r.data_rota IS NOT NULL) x
  WHERE rn = 1
),
pick_destination AS (
  SELECT * FROM (
    SELECT r.cod_rota, r.distancia_rota, r.tempo_rota, s.slot_pos, s.slot_time, s.temperatura, s.descricao,
           abs(s.dt * 1000000 - epoch_us(r.data_chegada)) AS gap,
           row_number() OVER (PARTITION BY r.cod_rota, r.distancia_rota, r.tempo_rota
                              ORDER BY abs(s.dt * 1000000 - epoch_us(r.data_chegada)), s.slot_pos) AS rn
    FROM routable r
    JOIN fc_slots s ON s.latitude = r.destino_latitude AND s.longitude = r.destino_longitude
    WHERE r.data_chegada IS NOT NULL) x
  WHERE rn = 1
),
weather AS (
  SELECT r.*,
         o.temperatura AS temperatura_origem, coalesce(tro.traducao, o.descricao) AS condicao_clima_origem,
         d.temperatura AS temperatura_destino, coalesce(trd.traducao, d.descricao) AS condicao_clima_destino,
         o.descricao AS descricao_origem, d.descricao AS descricao_destino,
         o.gap AS gap_origem, d.gap AS gap_destino
  FROM routable r
  LEFT JOIN pick_origin o ON o.cod_rota = r.cod_rota AND o.distancia_rota = r.distancia_rota
                         AND o.tempo_rota IS NOT DISTINCT FROM r.tempo_rota
  LEFT JOIN pick_destination d ON d.cod_rota = r.cod_rota AND d.distancia_rota = r.distancia_rota
                              AND d.tempo_rota IS NOT DISTINCT FROM r.tempo_rota
  LEFT JOIN translations tro ON tro.descricao = o.descricao
  LEFT JOIN translations trd ON trd.descricao = d.descricao
),
enriched AS (
  SELECT cod_pessoa, cod_rota, nome, sexo, idade, veiculo_de_preferencia, origem_rota, destino_rota,
         data_rota AS data_partida, finalidade_rota, origem_latitude, origem_longitude,
         destino_latitude, destino_longitude, distancia_rota, tempo_rota,
         temperatura_origem, condicao_clima_origem, temperatura_destino, condicao_clima_destino
  FROM weather
)
