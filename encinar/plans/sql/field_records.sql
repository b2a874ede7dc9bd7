-- The 20-column field-survey table.
WITH ind AS (
  SELECT regexp_replace(NULLIF(trim(Nombre_cientifico), ''), 'eduardii$', 'eduardi') AS sp, NULLIF(trim(Municipio), '') AS Municipio,
    NULLIF(trim(Localidad), '') AS Localidad, Longitud, Latitud, Prec_horizontal, NULLIF(trim(Fecha_colecta), '') AS f, NULLIF(trim(IMG_haz), '') AS IMG_haz
  FROM individuals
),
tx AS (SELECT NULLIF(trim(specificEpithet), '') AS ep, NULLIF(trim(ENDEMICIDAD), '') AS ENDEMICIDAD, NULLIF(trim(ESTATUS_NOM), '') AS nom,
  NULLIF(trim(ESTATUS_IUCN), '') AS iucn FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED')
SELECT 'COPANABIS' AS FUENTE, 'Tracheophyta' AS PHYLUM, 'Magnoliopsida' AS CLASE, 'Fagales' AS ORDEN, 'Fagaceae' AS FAMILIA,
  'Quercus' AS GENERO, i.sp AS ESPECIE, i.Municipio AS MUNICIPIO, i.Localidad AS LOCALIDAD, CAST(i.Longitud AS DOUBLE) AS LONGITUD,
  CAST(i.Latitud AS DOUBLE) AS LATITUD, CAST(i.Prec_horizontal AS DOUBLE) AS "PRECISIÓN",
  CASE WHEN regexp_matches(i.f, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
    CAST(try_strptime(regexp_extract(i.f, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%-m-%-d') AS DATE) END AS "FECHA DE REGISTRO",
  'Ejemplar' AS "TIPO DE REGISTRO", tx.ENDEMICIDAD, tx.nom AS "ESTATUS NOM", tx.iucn AS "ESTATUS IUCN", i.IMG_haz AS FOTOGRAFIA,
  '' AS REFERENCIA, '' AS OBSERVACIONES
FROM ind i LEFT JOIN tx ON i.sp IS NOT DISTINCT FROM tx.ep WHERE i.sp IS NOT NULL
