SELECT p.veiculo_de_preferencia,
       CASE WHEN p.veiculo_de_preferencia IN ('Carro', 'Moto') THEN 'driving' ELSE 'transit' END AS modo,
       count(*) AS pessoas,
       CAST(coalesce(sum((SELECT count(*) FROM rotas r WHERE r.cod_pessoa = p.cod_pessoa)), 0) AS BIGINT) AS viagens
FROM pessoas p GROUP BY p.veiculo_de_preferencia
