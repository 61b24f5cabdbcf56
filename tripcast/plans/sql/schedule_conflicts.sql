, spans AS (
  SELECT cod_pessoa, cod_rota, data_rota AS s, max(data_chegada) AS e
  FROM routable WHERE data_chegada IS NOT NULL GROUP BY ALL
)
SELECT a.cod_pessoa, a.cod_rota, a.s AS data_partida, a.e AS data_chegada, count(*) AS conflitos
FROM spans a JOIN spans b ON a.cod_pessoa = b.cod_pessoa AND a.cod_rota <> b.cod_rota
WHERE (b.s >= a.s AND b.s < a.e) OR (a.s >= b.s AND a.s < b.e)
GROUP BY ALL
