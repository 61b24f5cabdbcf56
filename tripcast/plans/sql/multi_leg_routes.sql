SELECT l.origem, l.destino, l.modo, CAST(l.trechos AS INTEGER) AS trechos,
       CAST(g.grupos AS INTEGER) AS grupos, CAST(g.com AS INTEGER) AS grupos_com_distancia, t.viagens
FROM (SELECT s.origem, s.destino, s.modo, count(DISTINCT s.leg_pos) AS trechos
      FROM steps s JOIN requested k ON s.origem = k.origem AND s.destino = k.destino AND s.modo = k.modo
      GROUP BY ALL HAVING count(DISTINCT s.leg_pos) >= 2) l
JOIN (SELECT origem, destino, modo, count(*) AS grupos, count(distancia_rota) AS com FROM groups GROUP BY ALL) g
  ON g.origem = l.origem AND g.destino = l.destino AND g.modo = l.modo
JOIN (SELECT origem_rota, destino_rota, modo, count(*) AS viagens FROM trips GROUP BY ALL) t
  ON t.origem_rota = l.origem AND t.destino_rota = l.destino AND t.modo = l.modo
