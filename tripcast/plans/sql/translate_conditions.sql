SELECT d.descricao, coalesce(t.traducao, d.descricao) AS condicao, t.traducao IS NOT NULL AS traduzida
FROM (SELECT DISTINCT s.descricao FROM fc_slots s
      JOIN points p ON s.latitude = p.latitude AND s.longitude = p.longitude
      WHERE s.descricao IS NOT NULL) d
LEFT JOIN translations t ON t.descricao = d.descricao
