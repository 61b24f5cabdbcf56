SELECT t.latitude, t.longitude, t.alvo_max, s.slot_max, l.obtido_em
FROM (SELECT latitude, longitude, max(alvo) AS alvo_max FROM (
        SELECT origem_latitude AS latitude, origem_longitude AS longitude, data_rota AS alvo FROM routable
        UNION ALL
        SELECT destino_latitude, destino_longitude, data_chegada FROM routable) x
      WHERE alvo IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL) t
JOIN fc_lookup l ON l.latitude = t.latitude AND l.longitude = t.longitude
LEFT JOIN (SELECT latitude, longitude, max(slot_time) AS slot_max FROM fc_slots GROUP BY ALL) s
       ON s.latitude = t.latitude AND s.longitude = t.longitude
WHERE s.slot_max IS NULL OR t.alvo_max > s.slot_max
