-- Waypoints in time order with the haversine step from the previous one.
WITH w AS (
  SELECT ID, time, lat, lon, ele, name, row_number() OVER (ORDER BY time, ID) AS position FROM waypoints
), p AS (
  SELECT *, lag(lat) OVER (ORDER BY position) AS plat, lag(lon) OVER (ORDER BY position) AS plon FROM w
)
SELECT ID, time, lat, lon, ele, name, position,
  CASE WHEN plat IS NOT NULL THEN 2 * 6371008.8 * asin(sqrt(least(1,
    pow(sin((radians(lat) - radians(plat)) / 2), 2) +
    cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) END AS step_m
FROM p
