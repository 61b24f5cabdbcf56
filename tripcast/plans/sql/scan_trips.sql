SELECT cod_rota, cod_pessoa, origem_rota, destino_rota, data_rota, finalidade_rota FROM rotas
