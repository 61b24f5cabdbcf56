SELECT p.latitude, p.longitude FROM points p
WHERE NOT EXISTS (SELECT 1 FROM forecast_raw f
                  WHERE f.erro IS NULL AND f.latitude = p.latitude AND f.longitude = p.longitude)
