SELECT r.cod_rota,
       CASE WHEN p.cod_pessoa IS NULL THEN 'sem_pessoa'
            WHEN k.linhas IS NULL THEN 'nao_buscada'
            WHEN c.id_resposta IS NULL THEN 'falha'
            WHEN (CASE WHEN json_valid(c.payload) THEN json_type(c.payload) END) IS DISTINCT FROM 'ARRAY' THEN 'invalido'
            WHEN json_array_length(c.payload) = 0 THEN 'sem_rota'
            WHEN st.passos IS NULL THEN 'sem_passos'
            ELSE 'sem_distancia' END AS motivo
FROM rotas r
LEFT JOIN people p ON p.cod_pessoa = r.cod_pessoa
LEFT JOIN (SELECT origem, destino, modo, count(*) AS linhas FROM directions_raw GROUP BY ALL) k
       ON k.origem = r.origem_rota AND k.destino = r.destino_rota AND k.modo = p.modo
LEFT JOIN dir_chosen c ON c.origem = r.origem_rota AND c.destino = r.destino_rota AND c.modo = p.modo
LEFT JOIN (SELECT origem, destino, modo, count(*) AS passos FROM steps GROUP BY ALL) st
       ON st.origem = r.origem_rota AND st.destino = r.destino_rota AND st.modo = p.modo
WHERE r.cod_rota NOT IN (SELECT cod_rota FROM enriched)
