-- Current directions response per request key over the whole log.
SELECT origem, destino, modo, id_resposta, obtido_em, payload FROM dir_chosen
