SELECT condicao_clima_origem, condicao_clima_destino, count(*) AS linhas, count(DISTINCT cod_rota) AS viagens
FROM enriched GROUP BY condicao_clima_origem, condicao_clima_destino
