-- Each field tree with the nearest waypoint by haversine distance, ties to the lowest id.
WITH t AS (
  SELECT row_number() OVER () AS pid, codigo_colecta, IMG_haz, Longitud AS lon, Latitud AS lat FROM individuals
), d AS (
  SELECT t.pid, w.ID, 2 * 6371008.8 * asin(sqrt(least(1,
    pow(sin((radians(w.lat) - radians(t.lat)) / 2), 2) +
    cos(radians(t.lat)) * cos(radians(w.lat)) * pow(sin((radians(w.lon) - radians(t.lon)) / 2), 2)))) AS dist
  FROM t, waypoints w
), b AS (
  SELECT pid, arg_min(ID, (dist, ID)) AS waypoint_id, min(dist) AS distance_m FROM d GROUP BY pid
)
SELECT t.codigo_colecta, t.IMG_haz, b.waypoint_id, b.distance_m FROM t LEFT JOIN b ON t.pid = b.pid
