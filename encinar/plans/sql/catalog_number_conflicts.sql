-- Catalogue numbers held by two or more distinct specimen ids.
WITH s AS (SELECT NULLIF(trim(catalogNumber), '') AS catalogNumber, gbifID, NULLIF(trim(ID_SP), '') AS ID_SP FROM specimens)
SELECT catalogNumber, count(DISTINCT gbifID) AS n_ids, list_sort(list_distinct(list(gbifID))) AS ids,
       count(DISTINCT ID_SP) AS n_species
FROM s GROUP BY catalogNumber HAVING count(DISTINCT gbifID) >= 2
