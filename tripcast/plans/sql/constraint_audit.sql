SELECT 'pk_pessoas_nula' AS regra, CAST(count(*) FILTER (WHERE cod_pessoa IS NULL) AS BIGINT) AS violacoes FROM pessoas
UNION ALL SELECT 'pk_rotas_nula', count(*) FILTER (WHERE cod_rota IS NULL) FROM rotas
UNION ALL SELECT 'pk_pessoas_duplicada', count(cod_pessoa) - count(DISTINCT cod_pessoa) FROM pessoas
UNION ALL SELECT 'pk_rotas_duplicada', count(cod_rota) - count(DISTINCT cod_rota) FROM rotas
UNION ALL SELECT 'fk_rotas_orfa', count(*) FROM rotas r
          WHERE r.cod_pessoa IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pessoas p WHERE p.cod_pessoa = r.cod_pessoa)
UNION ALL SELECT 'largura_nome', count(*) FILTER (WHERE length(nome) > 255) FROM pessoas
UNION ALL SELECT 'largura_sexo', count(*) FILTER (WHERE length(sexo) > 10) FROM pessoas
UNION ALL SELECT 'largura_veiculo', count(*) FILTER (WHERE length(veiculo_de_preferencia) > 50) FROM pessoas
UNION ALL SELECT 'largura_origem', count(*) FILTER (WHERE length(origem_rota) > 255) FROM rotas
UNION ALL SELECT 'largura_destino', count(*) FILTER (WHERE length(destino_rota) > 255) FROM rotas
UNION ALL SELECT 'largura_finalidade', count(*) FILTER (WHERE length(finalidade_rota) > 255) FROM rotas
