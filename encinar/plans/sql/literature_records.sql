-- Literature branch in the occurrence layout with its elevation checks.
WITH tax AS (
  SELECT NULLIF(trim(ID_SP), '') AS tid, NULLIF(trim(genero), '') AS tgen, NULLIF(trim(specificEpithet), '') AS tep, NULLIF(trim(author), '') AS author,
    NULLIF(trim(yearAuth), '') AS yearAuth, CASE WHEN regexp_matches(trim(Limite_altitudinal_min), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(Limite_altitudinal_min) AS DOUBLE) END AS lo, CASE WHEN regexp_matches(trim(Limite_altitudinal_max), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(Limite_altitudinal_max) AS DOUBLE) END AS hi,
    NULLIF(trim(SINONIMIA), '') AS SINONIMIA, NULLIF(trim(ENDEMICIDAD), '') AS ENDEMICIDAD, NULLIF(trim(ESTATUS_NOM), '') AS tnom,
    NULLIF(trim(ESTATUS_IUCN), '') AS ESTATUS_IUCN
  FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED'
),
cit AS (SELECT NULLIF(trim(ID_referencia), '') AS rid, NULLIF(trim(FUENTE), '') AS FUENTE, NULLIF(trim(REFERENCIA_APA), '') AS REFERENCIA_APA FROM citations),
lit0 AS (
  SELECT record_id, NULLIF(trim(genero), '') AS genero, coalesce(NULLIF(trim(epiteto_aceptado), ''), NULLIF(trim(specificEpithet), '')) AS epithet,
    NULLIF(trim(ID_referencia), '') AS ID_referencia, CASE WHEN regexp_matches(trim(LONGITUD), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(LONGITUD) AS DOUBLE) END AS lon, CASE WHEN regexp_matches(trim(LATITUD), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(LATITUD) AS DOUBLE) END AS lat, NULLIF(trim(MUNICIPIO), '') AS MUNICIPIO,
    NULLIF(trim(LOCALIDAD), '') AS LOCALIDAD, NULLIF(trim(PRECISION), '') AS PRECISION, NULLIF(trim(FECHA_DE_REGISTRO), '') AS FECHA
  FROM literature WHERE NULLIF(trim(LONGITUD), '') IS NOT NULL
),
lit1 AS (
  SELECT l.*, tax.*, c.elevation FROM lit0 l
  LEFT JOIN tax ON l.genero IS NOT DISTINCT FROM tax.tgen AND l.epithet IS NOT DISTINCT FROM tax.tep
  LEFT JOIN elevation_cells c ON c.cell_x = CAST(floor((l.lon + 102.3) / 0.01) AS BIGINT) AND c.cell_y = CAST(floor((l.lat - 19.7) / 0.01) AS BIGINT)
),
lit_st AS (SELECT tid, CASE WHEN count(elevation) = count(*) THEN avg(elevation) END AS mean_elev,
  CASE WHEN count(elevation) = count(*) THEN stddev_samp(elevation) END AS tol FROM lit1 GROUP BY tid),
lit AS (
  SELECT cit.FUENTE, l.genero AS GENERO, l.epithet AS ESPECIE, coalesce(l.author, 'NA') || ' ' || coalesce(l.yearAuth, 'NA') AS AUTOR,
    l.SINONIMIA, l.MUNICIPIO, l.LOCALIDAD, l.lon AS LONGITUD, l.lat AS LATITUD, l.PRECISION, l.FECHA,
    'REFERENCIA_BIBLIOGRAFICA' AS TIPO_DE_REGISTRO, l.ENDEMICIDAD, l.ESTATUS_IUCN, cit.REFERENCIA_APA,
    l.record_id, l.tid AS ID_SP, l.elevation, l.lo AS min_elev, l.hi AS max_elev, st.mean_elev, st.tol,
    CAST(CASE WHEN (l.elevation >= l.lo AND l.elevation <= l.hi) THEN 1 WHEN NOT (l.elevation >= l.lo AND l.elevation <= l.hi) AND (l.elevation >= l.lo - st.tol AND l.elevation <= l.hi + st.tol) THEN 2 WHEN NOT (l.elevation >= l.lo AND l.elevation <= l.hi) AND NOT (l.elevation >= l.lo - st.tol AND l.elevation <= l.hi + st.tol) THEN 0 END AS INTEGER) AS inRange
  FROM lit1 l LEFT JOIN lit_st st ON l.tid IS NOT DISTINCT FROM st.tid
  LEFT JOIN cit ON l.ID_referencia IS NOT DISTINCT FROM cit.rid
)
SELECT FUENTE, 'Tracheophyta' AS PHYLUM, 'Magnoliopsida' AS CLASE, 'Fagales' AS ORDEN, 'Fagaceae' AS FAMILIA, GENERO, ESPECIE, AUTOR, SINONIMIA, 'Encino' AS NOMBRE_COMUN, MUNICIPIO, LOCALIDAD, LONGITUD, LATITUD, PRECISION, FECHA AS "FECHA DE REGISTRO", TIPO_DE_REGISTRO, ENDEMICIDAD, 'Ausente' AS ESTATUS_NOM, ESTATUS_IUCN, REFERENCIA_APA, CAST(NULL AS VARCHAR) AS OBSERVACIONES, record_id, ID_SP, elevation, min_elev, max_elev, mean_elev, tol, inRange FROM lit
