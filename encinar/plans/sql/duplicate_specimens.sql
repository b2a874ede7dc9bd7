-- Specimen ids delivered more than once; identical when all copies agree in every column.
WITH v AS (SELECT DISTINCT * FROM specimens)
SELECT s.gbifID, s.copies, (v.variants = 1) AS identical
FROM (SELECT gbifID, count(*) AS copies FROM specimens GROUP BY gbifID HAVING count(*) > 1) s
JOIN (SELECT gbifID, count(*) AS variants FROM v GROUP BY gbifID) v USING (gbifID)
