-- Leg texts of every route of every log row that the distance or duration rule cannot read.
-- The leading comma continues the shared WITH list.
, all_legs AS (
  SELECT json_extract_string(payload, '$[' || i || '].legs[' || j || '].distance.text') AS d,
         json_extract_string(payload, '$[' || i || '].legs[' || j || '].duration.text') AS u
  FROM (SELECT payload, i, unnest(range(CAST(coalesce(json_array_length(json_extract(payload, '$[' || i || '].legs')), 0) AS BIGINT))) AS j
        FROM (SELECT payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i
              FROM directions_raw
              WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'ARRAY') a) b
)
SELECT campo, texto, count(*) AS trechos
FROM (SELECT 'distancia' AS campo, d AS texto FROM all_legs
      WHERE TRY_CAST(replace(regexp_replace(d, '[^0-9,]', '', 'g'), ',', '.') AS DOUBLE) IS NULL
      UNION ALL
      SELECT 'duracao', u FROM all_legs
      WHERE u IS NULL OR coalesce(list_sum(list_transform(
              regexp_extract_all(u, '([0-9]+)[\s\p{Z}\x0B\x85]*(dia|hora|minuto)', 0),
              lambda m: CAST(regexp_extract(m, '^([0-9]+)', 1) AS BIGINT) *
                        CASE WHEN suffix(m, 'dia') THEN 1440 WHEN suffix(m, 'hora') THEN 60 ELSE 1 END)), 0) = 0) x
GROUP BY campo, texto
