-- New and cumulative species per collection year among preserved specimens with an accepted taxon.
WITH s AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP, CAST(trim(year) AS INTEGER) AS year FROM specimens
  WHERE NULLIF(trim(basisOfRecord), '') = 'PRESERVED_SPECIMEN' AND regexp_matches(trim(year), '^[+-]?[0-9]+$')
), j AS (
  SELECT s.* FROM s JOIN (SELECT DISTINCT NULLIF(trim(ID_SP), '') AS ID_SP FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED') t
  ON s.ID_SP = t.ID_SP
), y AS (SELECT year, count(*) AS n_records FROM j GROUP BY year),
f AS (SELECT fy AS year, count(*) AS new_species FROM (SELECT ID_SP, min(year) AS fy FROM j GROUP BY ID_SP) GROUP BY fy)
SELECT y.year, y.n_records, coalesce(f.new_species, 0) AS new_species,
  CAST(sum(coalesce(f.new_species, 0)) OVER (ORDER BY y.year) AS BIGINT) AS cumulative_species
FROM y LEFT JOIN f USING (year)
