-- Each specimen's coordinates classified by the first problem that applies.
WITH bedges AS (
  SELECT q.feature_id AS fid, q.name AS fname, q.r[i][1] AS x1, q.r[i][2] AS y1, q.r[i+1][1] AS x2, q.r[i+1][2] AS y2
  FROM (SELECT feature_id, name, unnest(flatten(geometry)) AS r FROM boundaries ) q,
       LATERAL (SELECT unnest(range(1, len(q.r))) AS i)
),
pts AS (
  SELECT row_number() OVER () AS pid, gbifID, NULLIF(trim(decimalLongitude), '') AS lon_t, NULLIF(trim(decimalLatitude), '') AS lat_t,
    CASE WHEN regexp_matches(trim(decimalLongitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(decimalLongitude) AS DOUBLE) END AS lon, CASE WHEN regexp_matches(trim(decimalLatitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(decimalLatitude) AS DOUBLE) END AS lat FROM specimens
),
muni_hits AS (
  SELECT p.pid, e.fid, e.fname FROM (SELECT pid, 6378137.0 * radians(lon) AS x, 6378137.0 * asinh(tan(radians(lat))) AS y
                                    FROM pts WHERE lon IS NOT NULL AND lat IS NOT NULL) p
  JOIN bedges e ON (e.y1 > p.y) <> (e.y2 > p.y) AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
), muni_odd AS (
  SELECT pid, fid, any_value(fname) AS fname FROM muni_hits GROUP BY pid, fid HAVING count(*) % 2 = 1
), muni AS (
  SELECT pid, min(fid) AS fid, arg_min(fname, fid) AS fname FROM muni_odd GROUP BY pid
)
SELECT gbifID, lon, lat, CASE WHEN lon_t IS NULL OR lat_t IS NULL THEN 'missing'
  WHEN lon IS NULL OR lat IS NULL THEN 'unparsable'
  WHEN abs(lon) > 180 OR abs(lat) > 90 THEN 'out_of_range'
  WHEN m.fid IS NULL THEN 'outside_area' ELSE 'ok' END AS issue
FROM pts p LEFT JOIN muni m ON p.pid = m.pid
