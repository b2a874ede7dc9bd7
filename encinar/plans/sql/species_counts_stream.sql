-- Current observations (newest version per id) counted per parsed genus and epithet.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
), p AS (
  SELECT regexp_extract_all(scientific_name, '[\p{L}\p{N}]+')[1] AS genero,
    regexp_replace(regexp_extract_all(scientific_name, '[\p{L}\p{N}]+')[2], 'eduardii$', 'eduardi') AS epithet
  FROM o
)
SELECT genero, epithet, count(*) AS n_observations
FROM p
GROUP BY genero, epithet
