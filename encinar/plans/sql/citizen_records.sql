-- Citizen branch over current observations in the occurrence layout with its elevation checks.
WITH tax AS (
  SELECT NULLIF(trim(ID_SP), '') AS tid, NULLIF(trim(genero), '') AS tgen, NULLIF(trim(specificEpithet), '') AS tep, NULLIF(trim(author), '') AS author,
    NULLIF(trim(yearAuth), '') AS yearAuth, CASE WHEN regexp_matches(trim(Limite_altitudinal_min), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(Limite_altitudinal_min) AS DOUBLE) END AS lo, CASE WHEN regexp_matches(trim(Limite_altitudinal_max), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(Limite_altitudinal_max) AS DOUBLE) END AS hi,
    NULLIF(trim(SINONIMIA), '') AS SINONIMIA, NULLIF(trim(ENDEMICIDAD), '') AS ENDEMICIDAD, NULLIF(trim(ESTATUS_NOM), '') AS tnom,
    NULLIF(trim(ESTATUS_IUCN), '') AS ESTATUS_IUCN
  FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED'
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
),
bedges AS (
  SELECT q.feature_id AS fid, q.name AS fname, q.r[i][1] AS x1, q.r[i][2] AS y1, q.r[i+1][1] AS x2, q.r[i+1][2] AS y2
  FROM (SELECT feature_id, name, unnest(flatten(geometry)) AS r FROM boundaries ) q,
       LATERAL (SELECT unnest(range(1, len(q.r))) AS i)
),
cz0 AS (
  SELECT id, longitude AS lon, latitude AS lat, observed_on, NULLIF(trim(url), '') AS url, NULLIF(trim(place_guess), '') AS place_guess, positional_accuracy,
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
cz_st AS (SELECT epithet, avg(elevation) AS mean_elev, stddev_samp(elevation) AS tol FROM cz1 GROUP BY epithet),
cz_pts AS (SELECT DISTINCT id AS pid, lon, lat FROM cz0 WHERE epithet IS NOT NULL),
cz_muni_hits AS (
  SELECT p.pid, e.fid, e.fname FROM (SELECT pid, 6378137.0 * radians(lon) AS x, 6378137.0 * asinh(tan(radians(lat))) AS y
                                    FROM cz_pts WHERE lon IS NOT NULL AND lat IS NOT NULL) p
  JOIN bedges e ON (e.y1 > p.y) <> (e.y2 > p.y) AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
), cz_muni_odd AS (
  SELECT pid, fid, any_value(fname) AS fname FROM cz_muni_hits GROUP BY pid, fid HAVING count(*) % 2 = 1
), cz_muni AS (
  SELECT pid, min(fid) AS fid, arg_min(fname, fid) AS fname FROM cz_muni_odd GROUP BY pid
),
cz AS (
  SELECT 'Naturalista' AS FUENTE, z.genero AS GENERO, z.epithet AS ESPECIE,
    coalesce(z.author, 'NA') || ' ' || coalesce(z.yearAuth, 'NA') AS AUTOR, z.SINONIMIA, m.fname AS MUNICIPIO,
    z.place_guess AS LOCALIDAD, z.lon AS LONGITUD, z.lat AS LATITUD,
    CASE WHEN z.positional_accuracy = floor(z.positional_accuracy) AND abs(z.positional_accuracy) < 1e15
         THEN CAST(CAST(z.positional_accuracy AS BIGINT) AS VARCHAR) ELSE CAST(z.positional_accuracy AS VARCHAR) END AS PRECISION,
    strftime(z.observed_on, '%Y-%m-%d') AS FECHA, 'HUMAN_OBSERVATION' AS TIPO_DE_REGISTRO, z.ENDEMICIDAD, z.ESTATUS_IUCN,
    'Observaciones de Quercus de Guanajuato, México observada en ' || coalesce(strftime(z.observed_on, '%Y-%m-%d'), 'NA')
      || ' Exportada de ' || coalesce(z.url, 'NA') || ' en 2024-04-26' AS REFERENCIA_APA,
    z.id AS record_id, z.tid AS ID_SP, z.elevation, z.lo AS min_elev, z.hi AS max_elev, st.mean_elev, st.tol,
    CAST(CASE WHEN (z.elevation >= z.lo AND z.elevation <= z.hi) THEN 1 WHEN NOT (z.elevation >= z.lo AND z.elevation <= z.hi) AND (z.elevation >= z.lo - st.tol AND z.elevation <= z.hi + st.tol) THEN 2 WHEN NOT (z.elevation >= z.lo AND z.elevation <= z.hi) AND NOT (z.elevation >= z.lo - st.tol AND z.elevation <= z.hi + st.tol) THEN 0 END AS INTEGER) AS inRange
  FROM cz1 z LEFT JOIN cz_st st ON z.epithet IS NOT DISTINCT FROM st.epithet LEFT JOIN cz_muni m ON z.id = m.pid
)
SELECT FUENTE, 'Tracheophyta' AS PHYLUM, 'Magnoliopsida' AS CLASE, 'Fagales' AS ORDEN, 'Fagaceae' AS FAMILIA, GENERO, ESPECIE, AUTOR, SINONIMIA, 'Encino' AS NOMBRE_COMUN, MUNICIPIO, LOCALIDAD, LONGITUD, LATITUD, PRECISION, FECHA AS "FECHA DE REGISTRO", TIPO_DE_REGISTRO, ENDEMICIDAD, 'Ausente' AS ESTATUS_NOM, ESTATUS_IUCN, REFERENCIA_APA, CAST(NULL AS VARCHAR) AS OBSERVACIONES, record_id, ID_SP, elevation, min_elev, max_elev, mean_elev, tol, inRange FROM cz
