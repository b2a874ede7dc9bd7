-- Taxon groups with fewer than five preserved specimens and their share of all groups.
WITH s AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP FROM specimens
  WHERE NULLIF(trim(basisOfRecord), '') = 'PRESERVED_SPECIMEN'
), t AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(genero), '') AS genero,
    NULLIF(trim(specificEpithet), '') AS specificEpithet
  FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED'
), g AS (
  SELECT s.ID_SP, t.genero, t.specificEpithet, count(*) AS NUMERO_DE_REGISTROS
  FROM s LEFT JOIN t ON s.ID_SP IS NOT DISTINCT FROM t.ID_SP GROUP BY 1, 2, 3
)
SELECT ID_SP, genero, specificEpithet, NUMERO_DE_REGISTROS,
  (SELECT count(*) FILTER (WHERE NUMERO_DE_REGISTROS < 5) FROM g) * 1e2 / (SELECT count(*) FROM g) AS rare_share
FROM g WHERE NUMERO_DE_REGISTROS < 5
