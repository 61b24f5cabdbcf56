SELECT g.* FROM groups g
JOIN requested k ON g.origem = k.origem AND g.destino = k.destino AND g.modo = k.modo
