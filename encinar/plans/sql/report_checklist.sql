-- Distinct taxon records among preserved specimens, with the taxon id.
WITH s AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP FROM specimens
  WHERE NULLIF(trim(basisOfRecord), '') = 'PRESERVED_SPECIMEN'
), t AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(genero), '') AS genero,
    NULLIF(trim(specificEpithet), '') AS specificEpithet, NULLIF(trim(author), '') AS author,
    NULLIF(trim(yearAuth), '') AS yearAuth, NULLIF(trim(ENDEMICIDAD), '') AS ENDEMICIDAD,
    NULLIF(trim(ESTATUS_NOM), '') AS ESTATUS_NOM, NULLIF(trim(ESTATUS_IUCN), '') AS ESTATUS_IUCN
  FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED'
)
SELECT DISTINCT s.ID_SP, t.genero AS GENERO, t.specificEpithet AS ESPECIE,
  coalesce(t.author, 'NA') || ' ' || coalesce(t.yearAuth, 'NA') AS AUTOR, 'Encino' AS NOMBRE_COMUN,
  t.ENDEMICIDAD, t.ESTATUS_NOM, t.ESTATUS_IUCN
FROM s LEFT JOIN t ON s.ID_SP IS NOT DISTINCT FROM t.ID_SP
