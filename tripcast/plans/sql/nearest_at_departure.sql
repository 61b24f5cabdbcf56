SELECT r.cod_rota, r.distancia_rota, r.tempo_rota, o.slot_pos, o.slot_time, o.temperatura, o.descricao
FROM routable r
LEFT JOIN pick_origin o ON o.cod_rota = r.cod_rota AND o.distancia_rota = r.distancia_rota
                       AND o.tempo_rota IS NOT DISTINCT FROM r.tempo_rota
