-- The municipality of every current citizen observation.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
),
bedges AS (
  SELECT q.feature_id AS fid, q.name AS fname, q.r[i][1] AS x1, q.r[i][2] AS y1, q.r[i+1][1] AS x2, q.r[i+1][2] AS y2
  FROM (SELECT feature_id, name, unnest(flatten(geometry)) AS r FROM boundaries ) q,
       LATERAL (SELECT unnest(range(1, len(q.r))) AS i)
),
pts AS (SELECT id AS pid, longitude AS lon, latitude AS lat FROM latest),
muni_hits AS (
  SELECT p.pid, e.fid, e.fname FROM (SELECT pid, 6378137.0 * radians(lon) AS x, 6378137.0 * asinh(tan(radians(lat))) AS y
                                    FROM pts WHERE lon IS NOT NULL AND lat IS NOT NULL) p
  JOIN bedges e ON (e.y1 > p.y) <> (e.y2 > p.y) AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
), muni_odd AS (
  SELECT pid, fid, any_value(fname) AS fname FROM muni_hits GROUP BY pid, fid HAVING count(*) % 2 = 1
), muni AS (
  SELECT pid, min(fid) AS fid, arg_min(fname, fid) AS fname FROM muni_odd GROUP BY pid
)
SELECT p.pid AS id, m.fid AS feature_id, m.fname AS MUNICIPIO FROM pts p LEFT JOIN muni m ON p.pid = m.pid
