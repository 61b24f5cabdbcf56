SELECT * FROM (
WITH fc_state AS (
  SELECT k.latitude, k.longitude,
         CASE WHEN k.sucessos = 0 THEN 'falha'
              WHEN (CASE WHEN json_valid(c.payload) THEN json_type(c.payload) END) IS DISTINCT FROM 'OBJECT' THEN 'invalido'
              WHEN json_type(json_extract(c.payload, '$.list')) IS DISTINCT FROM 'ARRAY' THEN 'sem_lista'
              WHEN NOT EXISTS (SELECT 1 FROM fc_slots s WHERE s.latitude = k.latitude AND s.longitude = k.longitude)
                THEN 'lista_vazia'
              ELSE 'sem_temperatura' END AS motivo
  FROM (SELECT latitude, longitude, count(*) FILTER (WHERE erro IS NULL) AS sucessos
        FROM forecast_raw GROUP BY ALL) k
  LEFT JOIN fc_chosen c ON c.latitude = k.latitude AND c.longitude = k.longitude
)
SELECT w.cod_rota, w.distancia_rota, w.tempo_rota, 'origem' AS ponta,
       CASE WHEN w.data_rota IS NULL THEN 'sem_horario'
            WHEN w.origem_latitude IS NULL OR w.origem_longitude IS NULL THEN 'sem_ponto'
            WHEN f.motivo IS NULL THEN 'sem_resposta'
            ELSE f.motivo END AS motivo
FROM weather w LEFT JOIN fc_state f ON f.latitude = w.origem_latitude AND f.longitude = w.origem_longitude
WHERE w.temperatura_origem IS NULL
UNION ALL
SELECT w.cod_rota, w.distancia_rota, w.tempo_rota, 'destino',
       CASE WHEN w.data_chegada IS NULL THEN 'sem_horario'
            WHEN w.destino_latitude IS NULL OR w.destino_longitude IS NULL THEN 'sem_ponto'
            WHEN f.motivo IS NULL THEN 'sem_resposta'
            ELSE f.motivo END
FROM weather w LEFT JOIN fc_state f ON f.latitude = w.destino_latitude AND f.longitude = w.destino_longitude
WHERE w.temperatura_destino IS NULL
) reasons
