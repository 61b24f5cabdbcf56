SELECT cod_pessoa, nome, sexo, idade, veiculo_de_preferencia FROM pessoas
