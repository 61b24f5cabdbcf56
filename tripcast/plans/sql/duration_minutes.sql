SELECT t AS duration_text,
       CAST(coalesce(list_sum(list_transform(
         regexp_extract_all(t, '([0-9]+)[\s\p{Z}\x0B\x85]*(dia|hora|minuto)', 0),
         lambda m: CAST(regexp_extract(m, '^([0-9]+)', 1) AS BIGINT) *
                   CASE WHEN suffix(m, 'dia') THEN 1440 WHEN suffix(m, 'hora') THEN 60 ELSE 1 END)), 0) AS INTEGER) AS minutos
FROM (SELECT DISTINCT json_extract_string(payload, '$[' || i || '].legs[' || j || '].duration.text') AS t
      FROM (SELECT payload, i, unnest(range(CAST(coalesce(json_array_length(json_extract(payload, '$[' || i || '].legs')), 0) AS BIGINT))) AS j
            FROM (SELECT payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i
                  FROM directions_raw
                  WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'ARRAY') a) b) c
WHERE t IS NOT NULL
