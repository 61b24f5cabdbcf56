SELECT (SELECT count(*) FROM rotas) AS viagens,
       (SELECT count(*) FROM rotas r WHERE NOT EXISTS (SELECT 1 FROM people p WHERE p.cod_pessoa = r.cod_pessoa)) AS sem_pessoa,
       (SELECT count(*) FROM trips t WHERE NOT EXISTS (
          SELECT 1 FROM groups g WHERE g.origem = t.origem_rota AND g.destino = t.destino_rota AND g.modo = t.modo)) AS sem_rota,
       (SELECT count(*) FROM trips t WHERE EXISTS (
          SELECT 1 FROM groups g WHERE g.origem = t.origem_rota AND g.destino = t.destino_rota AND g.modo = t.modo)
          AND NOT EXISTS (SELECT 1 FROM routable r WHERE r.cod_rota = t.cod_rota)) AS sem_distancia,
       (SELECT count(*) FROM enriched) AS linhas_saida,
       (SELECT count(DISTINCT cod_rota) FROM enriched) AS viagens_saida,
       (SELECT count(*) FROM enriched WHERE temperatura_origem IS NULL) AS clima_origem_nulo,
       (SELECT count(*) FROM enriched WHERE temperatura_destino IS NULL) AS clima_destino_nulo,
       (SELECT count(*) FROM pick_origin o WHERE (
          SELECT count(*) FROM routable r JOIN fc_slots s
            ON s.latitude = r.origem_latitude AND s.longitude = r.origem_longitude
          WHERE r.cod_rota = o.cod_rota AND r.distancia_rota = o.distancia_rota
            AND r.tempo_rota IS NOT DISTINCT FROM o.tempo_rota
            AND abs(s.dt * 1000000 - epoch_us(r.data_rota)) = o.gap) >= 2) AS empates_origem
