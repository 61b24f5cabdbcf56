SELECT cod_pessoa, veiculo_de_preferencia, modo FROM people
