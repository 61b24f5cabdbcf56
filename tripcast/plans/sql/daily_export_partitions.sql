SELECT CAST(data_partida AS DATE) AS dia, count(*) AS linhas FROM enriched GROUP BY 1
