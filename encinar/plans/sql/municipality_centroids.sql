-- Area-weighted centroid of each municipality in degrees and the farthest-vertex radius.
WITH deg AS (
  SELECT feature_id, name, list_transform(geometry, lambda poly: list_transform(poly, lambda ring: list_transform(ring,
    lambda v: [degrees(v[1] / 6378137.0), degrees(atan(sinh(v[2] / 6378137.0)))]))) AS g
  FROM boundaries
), parts AS (
  SELECT feature_id, name, unnest(g) AS poly FROM deg
), rings AS (
  SELECT feature_id, name, poly[k] AS ring, k FROM parts, LATERAL (SELECT unnest(range(1, len(parts.poly) + 1)) AS k)
), terms AS (
  SELECT feature_id, name, k, ring[i][1] * ring[i+1][2] - ring[i+1][1] * ring[i][2] AS c,
    ring[i][1] + ring[i+1][1] AS sx, ring[i][2] + ring[i+1][2] AS sy
  FROM rings, LATERAL (SELECT unnest(range(1, len(rings.ring))) AS i)
), per_ring AS (
  SELECT feature_id, name, k, sum(c) AS a2, sum(sx * c) AS mx, sum(sy * c) AS my FROM terms GROUP BY 1, 2, 3
), w AS (
  SELECT feature_id, name,
    sum(CASE WHEN k = 1 THEN 1 ELSE -1 END * abs(a2) / 2) AS area,
    sum(CASE WHEN k = 1 THEN 1 ELSE -1 END * sign(a2) * mx / 6) AS mx,
    sum(CASE WHEN k = 1 THEN 1 ELSE -1 END * sign(a2) * my / 6) AS my
  FROM per_ring GROUP BY 1, 2
), c AS (SELECT feature_id, name, mx / area AS cx, my / area AS cy FROM w),
v AS (SELECT feature_id, unnest(flatten(flatten(g))) AS p FROM deg)
SELECT c.feature_id, c.name, c.cx, c.cy,
  max(2 * 6371008.8 * asin(sqrt(least(1, pow(sin((radians(v.p[2]) - radians(c.cy)) / 2), 2) +
    cos(radians(c.cy)) * cos(radians(v.p[2])) * pow(sin((radians(v.p[1]) - radians(c.cx)) / 2), 2))))) AS radius_m
FROM c JOIN v USING (feature_id) GROUP BY 1, 2, 3, 4
