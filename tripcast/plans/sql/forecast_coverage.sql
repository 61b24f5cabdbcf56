SELECT r.cod_rota, r.distancia_rota, r.tempo_rota,
       CASE WHEN r.data_rota IS NULL OR so.lo IS NULL THEN NULL
            ELSE r.data_rota BETWEEN so.lo AND so.hi END AS origem_coberta,
       CASE WHEN r.data_chegada IS NULL OR sd.lo IS NULL THEN NULL
            ELSE r.data_chegada BETWEEN sd.lo AND sd.hi END AS destino_coberta
FROM routable r
LEFT JOIN (SELECT latitude, longitude, min(slot_time) AS lo, max(slot_time) AS hi FROM fc_slots GROUP BY ALL) so
       ON so.latitude = r.origem_latitude AND so.longitude = r.origem_longitude
LEFT JOIN (SELECT latitude, longitude, min(slot_time) AS lo, max(slot_time) AS hi FROM fc_slots GROUP BY ALL) sd
       ON sd.latitude = r.destino_latitude AND sd.longitude = r.destino_longitude
