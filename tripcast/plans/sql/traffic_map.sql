, passed AS (
  SELECT t.cod_rota, t.modo, CAST(t.data_rota AS DATE) AS dia, s.step_pos,
         floor(s.latitude * 4) / 4 AS celula_latitude, floor(s.longitude * 4) / 4 AS celula_longitude
  FROM trips t JOIN steps s ON s.origem = t.origem_rota AND s.destino = t.destino_rota AND s.modo = t.modo
  WHERE s.distancia IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
marked AS (SELECT *, step_pos = min(step_pos) OVER (PARTITION BY cod_rota) AS inicio FROM passed)
SELECT dia, celula_latitude, celula_longitude, modo, count(DISTINCT cod_rota) AS viagens, count(*) FILTER (inicio) AS partidas
FROM marked GROUP BY ALL
