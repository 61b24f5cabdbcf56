SELECT CAST(posicao AS INTEGER) AS posicao, origem_rota, destino_rota, modo, viagens FROM (
  SELECT origem_rota, destino_rota, modo, count(*) AS viagens,
         row_number() OVER (ORDER BY count(*) DESC, origem_rota ASC NULLS FIRST,
                            destino_rota ASC NULLS FIRST, modo ASC NULLS FIRST) AS posicao
  FROM trips GROUP BY origem_rota, destino_rota, modo) x
WHERE posicao <= 20
