-- Per species, the share of located preserved specimens inside forest.
WITH tax AS (
  SELECT NULLIF(trim(ID_SP), '') AS tid, NULLIF(trim(genero), '') AS tgen, NULLIF(trim(specificEpithet), '') AS tep, NULLIF(trim(author), '') AS author,
    NULLIF(trim(yearAuth), '') AS yearAuth, CASE WHEN regexp_matches(trim(Limite_altitudinal_min), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(Limite_altitudinal_min) AS DOUBLE) END AS lo, CASE WHEN regexp_matches(trim(Limite_altitudinal_max), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(Limite_altitudinal_max) AS DOUBLE) END AS hi,
    NULLIF(trim(SINONIMIA), '') AS SINONIMIA, NULLIF(trim(ENDEMICIDAD), '') AS ENDEMICIDAD, NULLIF(trim(ESTATUS_NOM), '') AS tnom,
    NULLIF(trim(ESTATUS_IUCN), '') AS ESTATUS_IUCN
  FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED'
),
bedges AS (
  SELECT q.feature_id AS fid, q.name AS fname, q.r[i][1] AS x1, q.r[i][2] AS y1, q.r[i+1][1] AS x2, q.r[i+1][2] AS y2
  FROM (SELECT feature_id, name, unnest(flatten(geometry)) AS r FROM boundaries ) q,
       LATERAL (SELECT unnest(range(1, len(q.r))) AS i)
),
fedges AS (
  SELECT q.feature_id AS fid, q.name AS fname, q.r[i][1] AS x1, q.r[i][2] AS y1, q.r[i+1][1] AS x2, q.r[i+1][2] AS y2
  FROM (SELECT feature_id, formacion AS name, unnest(flatten(geometry)) AS r FROM land_cover WHERE formacion = 'Bosques') q,
       LATERAL (SELECT unnest(range(1, len(q.r))) AS i)
),
pts AS (
  SELECT row_number() OVER () AS pid, gbifID, NULLIF(trim(ID_SP), '') AS ID_SP, CASE WHEN regexp_matches(trim(decimalLongitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(decimalLongitude) AS DOUBLE) END AS lon, CASE WHEN regexp_matches(trim(decimalLatitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(decimalLatitude) AS DOUBLE) END AS lat
  FROM specimens WHERE NULLIF(trim(basisOfRecord), '') = 'PRESERVED_SPECIMEN'
),
muni_hits AS (
  SELECT p.pid, e.fid, e.fname FROM (SELECT pid, 6378137.0 * radians(lon) AS x, 6378137.0 * asinh(tan(radians(lat))) AS y
                                    FROM pts WHERE lon IS NOT NULL AND lat IS NOT NULL) p
  JOIN bedges e ON (e.y1 > p.y) <> (e.y2 > p.y) AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
), muni_odd AS (
  SELECT pid, fid, any_value(fname) AS fname FROM muni_hits GROUP BY pid, fid HAVING count(*) % 2 = 1
), muni AS (
  SELECT pid, min(fid) AS fid, arg_min(fname, fid) AS fname FROM muni_odd GROUP BY pid
),
forest_hits AS (
  SELECT p.pid, e.fid, e.fname FROM (SELECT pid, 6378137.0 * radians(lon) AS x, 6378137.0 * asinh(tan(radians(lat))) AS y
                                    FROM pts WHERE lon IS NOT NULL AND lat IS NOT NULL) p
  JOIN fedges e ON (e.y1 > p.y) <> (e.y2 > p.y) AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
), forest_odd AS (
  SELECT pid, fid, any_value(fname) AS fname FROM forest_hits GROUP BY pid, fid HAVING count(*) % 2 = 1
), forest AS (
  SELECT pid, min(fid) AS fid, arg_min(fname, fid) AS fname FROM forest_odd GROUP BY pid
),
mp AS (
  SELECT p.pid, p.gbifID, p.ID_SP, p.lon, p.lat, m.fname AS MUNICIPIO,
    CASE WHEN p.lon IS NOT NULL AND p.lat IS NOT NULL THEN f.fid IS NOT NULL END AS in_forest, f.fid AS forest_id
  FROM pts p LEFT JOIN muni m ON p.pid = m.pid LEFT JOIN forest f ON p.pid = f.pid
)
SELECT tax.tep AS epithet, count(*) AS n_located, count(*) FILTER (WHERE in_forest) AS n_forest,
  count(*) FILTER (WHERE in_forest) * 1e2 / count(*) AS forest_share
FROM mp LEFT JOIN tax ON mp.ID_SP IS NOT DISTINCT FROM tax.tid WHERE in_forest IS NOT NULL GROUP BY 1
