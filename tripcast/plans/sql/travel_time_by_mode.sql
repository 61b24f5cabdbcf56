SELECT modo, count(*) AS linhas, avg(distancia_rota) AS distancia_media, avg(tempo_rota) AS tempo_medio,
       min(tempo_rota) AS tempo_min, max(tempo_rota) AS tempo_max
FROM routable GROUP BY modo
