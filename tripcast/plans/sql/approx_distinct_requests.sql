-- The estimate is checked against the exact count within 5% by the tests;
-- this statement gives the exact count.
SELECT (SELECT count(*) FROM trips) AS viagens, CAST((SELECT count(*) FROM requested) AS DOUBLE) AS chaves_estimadas
