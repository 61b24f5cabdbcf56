SELECT k.latitude, k.longitude, k.linhas, k.falhas,
       CASE WHEN k.sucessos = 0 THEN 'erro'
            WHEN (CASE WHEN json_valid(c.payload) THEN json_type(c.payload) END) IS DISTINCT FROM 'OBJECT' THEN 'invalido'
            WHEN json_type(json_extract(c.payload, '$.list')) IS DISTINCT FROM 'ARRAY' THEN 'sem_lista'
            WHEN s.n IS NULL THEN 'lista_vazia'
            ELSE 'ok' END AS estado,
       CAST(CASE WHEN k.sucessos > 0 AND s.n IS NOT NULL THEN s.n END AS INTEGER) AS slots,
       CASE WHEN k.sucessos > 0 AND s.n IS NOT NULL THEN s.primeiro END AS primeiro_slot,
       CASE WHEN k.sucessos > 0 AND s.n IS NOT NULL THEN s.ultimo END AS ultimo_slot
FROM (SELECT latitude, longitude, count(*) AS linhas, count(erro) AS falhas,
             count(*) FILTER (WHERE erro IS NULL) AS sucessos
      FROM forecast_raw GROUP BY latitude, longitude) k
LEFT JOIN fc_chosen c ON c.latitude = k.latitude AND c.longitude = k.longitude
LEFT JOIN (SELECT latitude, longitude, count(*) AS n, min(slot_time) AS primeiro, max(slot_time) AS ultimo
           FROM fc_slots GROUP BY latitude, longitude) s
       ON s.latitude = k.latitude AND s.longitude = k.longitude
