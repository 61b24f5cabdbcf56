SELECT 'directions_raw' AS tabela, e.erro, count(*) AS linhas,
       count(DISTINCT (e.origem, e.destino, e.modo)) AS chaves,
       count(DISTINCT (e.origem, e.destino, e.modo)) FILTER (WHERE EXISTS (
         SELECT 1 FROM directions_raw s WHERE s.erro IS NULL AND s.origem = e.origem
           AND s.destino = e.destino AND s.modo = e.modo)) AS recuperadas
FROM directions_raw e WHERE e.erro IS NOT NULL GROUP BY e.erro
UNION ALL
SELECT 'forecast_raw', e.erro, count(*),
       count(DISTINCT (e.latitude, e.longitude)),
       count(DISTINCT (e.latitude, e.longitude)) FILTER (WHERE EXISTS (
         SELECT 1 FROM forecast_raw s WHERE s.erro IS NULL AND s.latitude = e.latitude
           AND s.longitude = e.longitude))
FROM forecast_raw e WHERE e.erro IS NOT NULL GROUP BY e.erro
