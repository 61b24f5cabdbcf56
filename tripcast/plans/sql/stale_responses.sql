, agora AS (SELECT max(obtido_em) AS t FROM (SELECT obtido_em FROM directions_raw UNION ALL SELECT obtido_em FROM forecast_raw) x)
SELECT 'directions_raw' AS tabela, origem, destino, modo, NULL AS latitude, NULL AS longitude, id_resposta, obtido_em
FROM dir_lookup WHERE obtido_em < (SELECT t FROM agora) - INTERVAL 24 HOURS
UNION ALL
SELECT 'forecast_raw', NULL, NULL, NULL, latitude, longitude, id_resposta, obtido_em
FROM fc_lookup WHERE obtido_em < (SELECT t FROM agora) - INTERVAL 24 HOURS
