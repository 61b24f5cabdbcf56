SELECT r.cod_rota, r.distancia_rota, r.tempo_rota, d.slot_pos, d.slot_time, d.temperatura, d.descricao
FROM routable r
LEFT JOIN pick_destination d ON d.cod_rota = r.cod_rota AND d.distancia_rota = r.distancia_rota
                            AND d.tempo_rota IS NOT DISTINCT FROM r.tempo_rota
