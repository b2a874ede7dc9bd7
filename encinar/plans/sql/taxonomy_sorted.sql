-- Accepted taxonomy as trimmed text, numbered by id in text order, NULL last.
WITH t AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(status), '') AS status, NULLIF(trim(genero), '') AS genero,
    NULLIF(trim(specificEpithet), '') AS specificEpithet, NULLIF(trim(author), '') AS author,
    NULLIF(trim(yearAuth), '') AS yearAuth, NULLIF(trim(Limite_altitudinal_min), '') AS Limite_altitudinal_min,
    NULLIF(trim(Limite_altitudinal_max), '') AS Limite_altitudinal_max, NULLIF(trim(SINONIMIA), '') AS SINONIMIA,
    NULLIF(trim(ENDEMICIDAD), '') AS ENDEMICIDAD, NULLIF(trim(ESTATUS_NOM), '') AS ESTATUS_NOM,
    NULLIF(trim(ESTATUS_IUCN), '') AS ESTATUS_IUCN, NULLIF(trim(accepted_id), '') AS accepted_id
  FROM taxa
)
SELECT *, CAST(row_number() OVER (ORDER BY ID_SP COLLATE "C" ASC NULLS LAST, status COLLATE "C" NULLS LAST,
  genero COLLATE "C" NULLS LAST, specificEpithet COLLATE "C" NULLS LAST, author COLLATE "C" NULLS LAST,
  yearAuth COLLATE "C" NULLS LAST, Limite_altitudinal_min COLLATE "C" NULLS LAST,
  Limite_altitudinal_max COLLATE "C" NULLS LAST, SINONIMIA COLLATE "C" NULLS LAST,
  ENDEMICIDAD COLLATE "C" NULLS LAST, ESTATUS_NOM COLLATE "C" NULLS LAST,
  ESTATUS_IUCN COLLATE "C" NULLS LAST, accepted_id COLLATE "C" NULLS LAST) AS INTEGER) AS position
FROM t WHERE status = 'ACCEPTED'
