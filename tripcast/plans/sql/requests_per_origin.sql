SELECT origem_rota, count(*) AS viagens,
       (SELECT count(*) FROM (SELECT DISTINCT t2.destino_rota, t2.modo FROM trips t2
                              WHERE t2.origem_rota IS NOT DISTINCT FROM t.origem_rota) d) AS chaves
FROM trips t GROUP BY origem_rota
