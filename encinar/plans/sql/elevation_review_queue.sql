-- Records beyond the widened elevation range of their species.
WITH tax AS (
  SELECT NULLIF(trim(ID_SP), '') AS tid, NULLIF(trim(genero), '') AS tgen, NULLIF(trim(specificEpithet), '') AS tep, NULLIF(trim(author), '') AS author,
    NULLIF(trim(yearAuth), '') AS yearAuth, CASE WHEN regexp_matches(trim(Limite_altitudinal_min), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(Limite_altitudinal_min) AS DOUBLE) END AS lo, CASE WHEN regexp_matches(trim(Limite_altitudinal_max), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(Limite_altitudinal_max) AS DOUBLE) END AS hi,
    NULLIF(trim(SINONIMIA), '') AS SINONIMIA, NULLIF(trim(ENDEMICIDAD), '') AS ENDEMICIDAD, NULLIF(trim(ESTATUS_NOM), '') AS tnom,
    NULLIF(trim(ESTATUS_IUCN), '') AS ESTATUS_IUCN
  FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED'
),
cit AS (SELECT NULLIF(trim(ID_referencia), '') AS rid, NULLIF(trim(FUENTE), '') AS FUENTE, NULLIF(trim(REFERENCIA_APA), '') AS REFERENCIA_APA FROM citations),
spec0 AS (
  SELECT row_number() OVER () AS pid, gbifID, NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(ID_referencia), '') AS ID_referencia,
    NULLIF(trim(basisOfRecord), '') AS basisOfRecord, CASE WHEN regexp_matches(trim(elevation_y), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(elevation_y) AS DOUBLE) END AS elevation,
    CASE WHEN regexp_matches(trim(decimalLongitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(decimalLongitude) AS DOUBLE) END AS lon, CASE WHEN regexp_matches(trim(decimalLatitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(decimalLatitude) AS DOUBLE) END AS lat,
    NULLIF(trim(coordinateUncertaintyInMeters), '') AS prec, NULLIF(trim(day), '') AS d, NULLIF(trim(month), '') AS m, NULLIF(trim(year), '') AS y,
    NULLIF(trim(LOCALIDAD), '') AS LOCALIDAD
  FROM specimens WHERE NULLIF(trim(basisOfRecord), '') = 'PRESERVED_SPECIMEN'
),
spec1 AS (SELECT row_number() OVER () AS rowid, * FROM spec0 LEFT JOIN tax ON spec0.ID_SP IS NOT DISTINCT FROM tax.tid),
spec_st AS (SELECT ID_SP, stddev_samp(elevation) AS tol FROM spec1 GROUP BY ID_SP),
spec AS (
  SELECT 'specimens' AS branch, s.gbifID AS record_id, s.ID_SP, s.tep AS epithet, s.elevation, s.lo AS min_elev, s.hi AS max_elev,
    st.tol, CAST(CASE WHEN (s.elevation >= s.lo AND s.elevation <= s.hi) THEN 1 WHEN NOT (s.elevation >= s.lo AND s.elevation <= s.hi) AND (s.elevation >= s.lo - st.tol AND s.elevation <= s.hi + st.tol) THEN 2 WHEN NOT (s.elevation >= s.lo AND s.elevation <= s.hi) AND NOT (s.elevation >= s.lo - st.tol AND s.elevation <= s.hi + st.tol) THEN 0 END AS INTEGER) AS inRange, s.pid, s.rowid,
    cit.FUENTE, s.tgen AS GENERO, s.tep AS ESPECIE, coalesce(s.author, 'NA') || ' ' || coalesce(s.yearAuth, 'NA') AS AUTOR,
    s.ENDEMICIDAD, s.ESTATUS_IUCN, s.lon AS LONGITUD, s.lat AS LATITUD, cit.REFERENCIA_APA,
    coalesce(s.d, 'NA') || '/' || coalesce(s.m, 'NA') || '/' || coalesce(s.y, 'NA') AS FECHA
  FROM spec1 s LEFT JOIN spec_st st ON s.ID_SP IS NOT DISTINCT FROM st.ID_SP
  LEFT JOIN cit ON s.ID_referencia IS NOT DISTINCT FROM cit.rid
),
lit0 AS (
  SELECT record_id, NULLIF(trim(genero), '') AS genero, coalesce(NULLIF(trim(epiteto_aceptado), ''), NULLIF(trim(specificEpithet), '')) AS epithet,
    NULLIF(trim(ID_referencia), '') AS ID_referencia, CASE WHEN regexp_matches(trim(LONGITUD), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(LONGITUD) AS DOUBLE) END AS lon, CASE WHEN regexp_matches(trim(LATITUD), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(LATITUD) AS DOUBLE) END AS lat, NULLIF(trim(MUNICIPIO), '') AS MUNICIPIO,
    NULLIF(trim(FECHA_DE_REGISTRO), '') AS FECHA
  FROM literature WHERE NULLIF(trim(LONGITUD), '') IS NOT NULL
),
lit1 AS (
  SELECT l.*, tax.*, c.elevation FROM lit0 l
  LEFT JOIN tax ON l.genero IS NOT DISTINCT FROM tax.tgen AND l.epithet IS NOT DISTINCT FROM tax.tep
  LEFT JOIN elevation_cells c ON c.cell_x = CAST(floor((l.lon + 102.3) / 0.01) AS BIGINT) AND c.cell_y = CAST(floor((l.lat - 19.7) / 0.01) AS BIGINT)
),
lit_st AS (SELECT tid, CASE WHEN count(elevation) = count(*) THEN stddev_samp(elevation) END AS tol FROM lit1 GROUP BY tid),
lit AS (
  SELECT 'literature' AS branch, l.record_id, l.tid AS ID_SP, l.epithet, l.elevation, l.lo AS min_elev, l.hi AS max_elev, st.tol,
    CAST(CASE WHEN (l.elevation >= l.lo AND l.elevation <= l.hi) THEN 1 WHEN NOT (l.elevation >= l.lo AND l.elevation <= l.hi) AND (l.elevation >= l.lo - st.tol AND l.elevation <= l.hi + st.tol) THEN 2 WHEN NOT (l.elevation >= l.lo AND l.elevation <= l.hi) AND NOT (l.elevation >= l.lo - st.tol AND l.elevation <= l.hi + st.tol) THEN 0 END AS INTEGER) AS inRange,
    cit.FUENTE, l.genero AS GENERO, l.epithet AS ESPECIE, coalesce(l.author, 'NA') || ' ' || coalesce(l.yearAuth, 'NA') AS AUTOR,
    l.ENDEMICIDAD, l.ESTATUS_IUCN, l.lon AS LONGITUD, l.lat AS LATITUD, cit.REFERENCIA_APA, l.MUNICIPIO, l.FECHA
  FROM lit1 l LEFT JOIN lit_st st ON l.tid IS NOT DISTINCT FROM st.tid
  LEFT JOIN cit ON l.ID_referencia IS NOT DISTINCT FROM cit.rid
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
),
cz0 AS (
  SELECT id, longitude AS lon, latitude AS lat, observed_on, url,
    regexp_extract_all(trim(scientific_name), '[\p{L}\p{N}]+')[1] AS genero,
    regexp_replace(regexp_extract_all(trim(scientific_name), '[\p{L}\p{N}]+')[2], 'eduardii$', 'eduardi') AS epithet
  FROM latest
),
cz1 AS (
  SELECT z.*, tax.*, c.elevation FROM cz0 z
  LEFT JOIN tax ON z.genero IS NOT DISTINCT FROM tax.tgen AND z.epithet IS NOT DISTINCT FROM tax.tep
  LEFT JOIN elevation_cells c ON c.cell_x = CAST(floor((z.lon + 102.3) / 0.01) AS BIGINT) AND c.cell_y = CAST(floor((z.lat - 19.7) / 0.01) AS BIGINT)
  WHERE z.epithet IS NOT NULL
),
cz_st AS (SELECT epithet, stddev_samp(elevation) AS tol FROM cz1 GROUP BY epithet),
cz AS (
  SELECT 'citizen' AS branch, z.id AS record_id, z.tid AS ID_SP, z.epithet, z.elevation, z.lo AS min_elev, z.hi AS max_elev, st.tol,
    CAST(CASE WHEN (z.elevation >= z.lo AND z.elevation <= z.hi) THEN 1 WHEN NOT (z.elevation >= z.lo AND z.elevation <= z.hi) AND (z.elevation >= z.lo - st.tol AND z.elevation <= z.hi + st.tol) THEN 2 WHEN NOT (z.elevation >= z.lo AND z.elevation <= z.hi) AND NOT (z.elevation >= z.lo - st.tol AND z.elevation <= z.hi + st.tol) THEN 0 END AS INTEGER) AS inRange, z.id AS pid,
    'Naturalista' AS FUENTE, z.genero AS GENERO, z.epithet AS ESPECIE,
    coalesce(z.author, 'NA') || ' ' || coalesce(z.yearAuth, 'NA') AS AUTOR,
    z.ENDEMICIDAD, z.ESTATUS_IUCN, z.lon AS LONGITUD, z.lat AS LATITUD,
    'Observaciones de Quercus de Guanajuato, México observada en ' || coalesce(strftime(z.observed_on, '%Y-%m-%d'), 'NA')
      || ' Exportada de ' || coalesce(z.url, 'NA') || ' en 2024-04-26' AS REFERENCIA_APA,
    strftime(z.observed_on, '%Y-%m-%d') AS FECHA
  FROM cz1 z LEFT JOIN cz_st st ON z.epithet IS NOT DISTINCT FROM st.epithet
),
rows AS (
  SELECT branch, record_id, ID_SP, epithet, elevation, min_elev, max_elev, tol, inRange FROM spec
  UNION ALL SELECT branch, record_id, ID_SP, epithet, elevation, min_elev, max_elev, tol, inRange FROM lit
  UNION ALL SELECT branch, record_id, ID_SP, epithet, elevation, min_elev, max_elev, tol, inRange FROM cz
)
SELECT branch, record_id, epithet, elevation, min_elev, max_elev, tol FROM rows WHERE inRange = 0
