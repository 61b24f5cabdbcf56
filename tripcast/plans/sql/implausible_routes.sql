, checked AS (
  SELECT g.*, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(destino_latitude - origem_latitude) / 2), 2)
         + cos(radians(origem_latitude)) * cos(radians(destino_latitude)) * pow(sin(radians(destino_longitude - origem_longitude) / 2), 2)))) AS reta
  FROM groups g WHERE distancia_rota IS NOT NULL
)
SELECT c.origem, c.destino, c.modo, distancia_rota, tempo_rota,
       CASE WHEN destino_latitude + destino_longitude + origem_latitude + origem_longitude IS NOT NULL THEN reta END AS linha_reta_km,
       CASE WHEN distancia_rota < linha_reta_km THEN 'curta' WHEN distancia_rota * 60 > tempo_rota * 200 THEN 'rapida' END AS motivo,
       count(*) AS viagens
FROM checked c JOIN trips t ON t.origem_rota = c.origem AND t.destino_rota = c.destino AND t.modo = c.modo
WHERE motivo IS NOT NULL GROUP BY ALL
