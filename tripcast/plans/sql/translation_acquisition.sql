SELECT DISTINCT d AS descricao
FROM (SELECT descricao_origem AS d FROM weather UNION ALL SELECT descricao_destino FROM weather) x
WHERE d IS NOT NULL AND d NOT IN (SELECT descricao FROM translations)
