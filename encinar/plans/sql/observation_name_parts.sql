-- Genus and epithet of each current observation's name, matched to accepted taxa.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
), p AS (
  SELECT id, scientific_name, regexp_extract_all(scientific_name, '[\p{L}\p{N}]+')[1] AS genero,
    regexp_replace(regexp_extract_all(scientific_name, '[\p{L}\p{N}]+')[2], 'eduardii$', 'eduardi') AS epithet
  FROM o
), t AS (
  SELECT NULLIF(trim(genero), '') AS genero, NULLIF(trim(specificEpithet), '') AS specificEpithet, min(NULLIF(trim(ID_SP), '')) AS matched_id
  FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED' GROUP BY 1, 2
)
SELECT p.id, p.scientific_name, p.genero, p.epithet, t.matched_id
FROM p LEFT JOIN t ON p.genero = t.genero AND p.epithet = t.specificEpithet
