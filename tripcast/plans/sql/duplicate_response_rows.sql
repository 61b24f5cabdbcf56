SELECT 'directions_raw' AS tabela, id_resposta, count(*) AS copias FROM directions_raw
GROUP BY id_resposta HAVING count(*) > 1
UNION ALL
SELECT 'forecast_raw', id_resposta, count(*) FROM forecast_raw
GROUP BY id_resposta HAVING count(*) > 1
