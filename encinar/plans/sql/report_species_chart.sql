-- Specimen groups per chart label, their median and total counts, ordered by median.
WITH s AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP FROM specimens
  WHERE NULLIF(trim(basisOfRecord), '') = 'PRESERVED_SPECIMEN'
), t AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(genero), '') AS genero,
    NULLIF(trim(specificEpithet), '') AS specificEpithet
  FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED'
), g AS (
  SELECT s.ID_SP, t.genero, t.specificEpithet, count(*) AS c
  FROM s LEFT JOIN t ON s.ID_SP IS NOT DISTINCT FROM t.ID_SP GROUP BY 1, 2, 3
), l AS (
  SELECT 'Q. ' || coalesce(specificEpithet, 'NA') AS label, count(*) AS n_groups,
         CAST(median(c) AS DOUBLE) AS median_count, CAST(sum(c) AS BIGINT) AS total
  FROM g GROUP BY 1
)
SELECT *, CAST(row_number() OVER (ORDER BY median_count, label COLLATE "C") AS INTEGER) AS position FROM l
