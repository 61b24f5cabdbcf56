SELECT t AS distance_text,
       TRY_CAST(replace(regexp_replace(t, '[^0-9,]', '', 'g'), ',', '.') AS DOUBLE) AS distancia
FROM (SELECT DISTINCT json_extract_string(payload, '$[' || i || '].legs[' || j || '].distance.text') AS t
      FROM (SELECT payload, i, unnest(range(CAST(coalesce(json_array_length(json_extract(payload, '$[' || i || '].legs')), 0) AS BIGINT))) AS j
            FROM (SELECT payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i
                  FROM directions_raw
                  WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'ARRAY') a) b) c
WHERE t IS NOT NULL
