, responses AS (
  SELECT DISTINCT ON (id_resposta) * FROM forecast_raw WHERE erro IS NULL
),
all_slots AS (
  SELECT id_resposta, latitude, longitude, obtido_em, i,
         TRY_CAST(json_extract_string(payload, '$.list[' || i || '].dt') AS BIGINT) AS dt,
         TRY_CAST(json_extract_string(payload, '$.list[' || i || '].main.temp') AS DOUBLE) AS t,
         json_extract_string(payload, '$.list[' || i || '].weather[0].description') AS d
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(json_extract(payload, '$.list')), 0) AS BIGINT))) AS i
        FROM responses WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT') x
),
one_each AS (
  SELECT * FROM all_slots WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_resposta, dt ORDER BY i) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude, dt ORDER BY obtido_em, id_resposta) AS n FROM one_each
)
SELECT CAST(floor((a.dt * 1000000 - epoch_us(a.obtido_em)) / 86400000000.0) AS INTEGER) AS antecedencia_dias, count(*) AS revisoes,
       avg(abs(b.t - a.t)) AS variacao_media, count(*) FILTER (a.d IS DISTINCT FROM b.d) AS condicoes_alteradas
FROM numbered a JOIN numbered b ON a.latitude = b.latitude AND a.longitude = b.longitude AND a.dt = b.dt AND b.n = a.n + 1
GROUP BY 1
