SELECT s.latitude, s.longitude, s.slot_pos, s.dt, s.slot_time, s.temperatura, s.descricao
FROM fc_slots s JOIN points p ON s.latitude = p.latitude AND s.longitude = p.longitude
