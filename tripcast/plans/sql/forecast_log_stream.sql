-- Current forecast response per point over the whole log.
SELECT latitude, longitude, id_resposta, obtido_em, payload FROM fc_chosen
