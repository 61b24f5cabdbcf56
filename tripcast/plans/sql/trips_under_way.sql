, spans AS (
  SELECT cod_rota, modo, data_rota AS s, max(data_chegada) AS e
  FROM routable WHERE data_chegada IS NOT NULL GROUP BY ALL
),
hours AS (
  SELECT s, modo, unnest(generate_series(date_trunc('hour', s),
                                         date_trunc('hour', greatest(s, e - INTERVAL 1 MICROSECOND)), INTERVAL 1 HOUR)) AS hora
  FROM spans
)
SELECT hora, modo, count(*) AS viagens, count(*) FILTER (date_trunc('hour', s) = hora) AS partidas
FROM hours GROUP BY ALL
