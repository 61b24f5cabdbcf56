SELECT k.origem, k.destino, k.modo FROM requested k
WHERE k.origem IS NOT NULL AND k.destino IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM directions_raw d
                  WHERE d.erro IS NULL AND d.origem = k.origem AND d.destino = k.destino AND d.modo = k.modo)
