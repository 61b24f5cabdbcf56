SELECT k.origem, k.destino, k.modo, k.linhas, k.falhas,
       CASE WHEN c.payload IS NULL AND k.sucessos = 0 THEN 'erro'
            WHEN json_type(c.body) IS DISTINCT FROM 'ARRAY' THEN 'invalido'
            WHEN json_array_length(c.body) = 0 THEN 'sem_rota'
            WHEN coalesce(st.passos, 0) = 0 THEN 'sem_passos'
            ELSE 'ok' END AS estado,
       CAST(CASE WHEN json_type(c.body) = 'ARRAY'
                 THEN json_array_length(c.body) END AS INTEGER) AS rotas,
       CAST(CASE WHEN json_type(c.body) = 'ARRAY'
                  AND json_array_length(c.body) > 0
                 THEN coalesce(json_array_length(json_extract(c.body, '$[0].legs')), 0) END AS INTEGER) AS trechos,
       CAST(CASE WHEN json_type(c.body) = 'ARRAY'
                  AND json_array_length(c.body) > 0
                 THEN coalesce(st.passos, 0) END AS INTEGER) AS passos
FROM (SELECT origem, destino, modo, count(*) AS linhas, count(erro) AS falhas,
             count(*) FILTER (WHERE erro IS NULL) AS sucessos
      FROM directions_raw GROUP BY origem, destino, modo) k
LEFT JOIN (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM dir_chosen) c ON c.origem = k.origem AND c.destino = k.destino AND c.modo = k.modo
LEFT JOIN (SELECT origem, destino, modo, count(*) AS passos FROM steps GROUP BY origem, destino, modo) st
       ON st.origem = k.origem AND st.destino = k.destino AND st.modo = k.modo
