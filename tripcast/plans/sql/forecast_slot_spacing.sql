-- Per used point with a chosen forecast: slot count, first and last slot, and the
-- smallest, largest and non-positive steps between consecutive slots in list order.
SELECT l.latitude, l.longitude, CAST(coalesce(s.slots, 0) AS INTEGER) AS slots,
       s.primeiro_slot, s.ultimo_slot, s.menor_passo_s, s.maior_passo_s,
       CAST(coalesce(s.fora_de_ordem, 0) AS INTEGER) AS fora_de_ordem
FROM fc_lookup l
LEFT JOIN (SELECT latitude, longitude, count(*) AS slots,
                  arg_min(slot_time, slot_pos) AS primeiro_slot, arg_max(slot_time, slot_pos) AS ultimo_slot,
                  min(passo) AS menor_passo_s, max(passo) AS maior_passo_s,
                  count(*) FILTER (WHERE passo <= 0) AS fora_de_ordem
           FROM (SELECT *, dt - lag(dt) OVER (PARTITION BY latitude, longitude ORDER BY slot_pos) AS passo
                 FROM fc_slots) x
           GROUP BY latitude, longitude) s
  ON s.latitude = l.latitude AND s.longitude = l.longitude
WHERE l.payload IS NOT NULL
