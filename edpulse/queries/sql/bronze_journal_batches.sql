SELECT DISTINCT (millions + (remainder > 0)::INT)::BIGINT AS batch, norec, libelle
FROM (SELECT *, norec // 1000000 AS millions, norec % 1000000 AS remainder FROM journal)
