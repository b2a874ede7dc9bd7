-- Current observations per parsed epithet and calendar month, with the month's share.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
), e AS (
  SELECT regexp_replace(regexp_extract_all(scientific_name, '[\p{L}\p{N}]+')[2], 'eduardii$', 'eduardi') AS epithet,
         CAST(month(observed_on) AS INTEGER) AS month
  FROM o WHERE observed_on IS NOT NULL
), g AS (SELECT epithet, month, count(*) AS n FROM e WHERE epithet IS NOT NULL GROUP BY 1, 2)
SELECT epithet, month, n, n * 1e2 / sum(n) OVER (PARTITION BY epithet) AS share FROM g
