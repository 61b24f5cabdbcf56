-- Each trip of a known traveller with its key's ordered step list, empty when there is none.
SELECT t.cod_rota, coalesce(r.dados_rota, []) AS dados_rota
FROM trips t
LEFT JOIN (SELECT origem, destino, modo,
                  list({'latitude': latitude, 'longitude': longitude, 'distancia': distancia, 'tempo': tempo}
                       ORDER BY step_pos) AS dados_rota
           FROM steps GROUP BY origem, destino, modo) r
  ON r.origem = t.origem_rota AND r.destino = t.destino_rota AND r.modo = t.modo
