SELECT 'directions_raw' AS tabela, id_resposta FROM (SELECT DISTINCT * FROM directions_raw) d
QUALIFY row_number() OVER (PARTITION BY origem, destino, modo ORDER BY erro IS NULL DESC, obtido_em DESC, id_resposta DESC) = 1
UNION ALL
SELECT 'forecast_raw', id_resposta FROM (SELECT DISTINCT * FROM forecast_raw) f
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY erro IS NULL DESC, obtido_em DESC, id_resposta DESC) = 1
