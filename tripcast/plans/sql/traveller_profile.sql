SELECT p.cod_pessoa, r.viagens, coalesce(e.com_rota, 0) AS viagens_com_rota, e.distancia_media, e.tempo_medio
FROM pessoas p
JOIN (SELECT cod_pessoa, count(*) AS viagens FROM rotas GROUP BY cod_pessoa) r ON r.cod_pessoa = p.cod_pessoa
LEFT JOIN (SELECT cod_pessoa, count(DISTINCT cod_rota) AS com_rota, avg(distancia_rota) AS distancia_media,
                  avg(tempo_rota) AS tempo_medio
           FROM enriched GROUP BY cod_pessoa) e ON e.cod_pessoa = p.cod_pessoa
