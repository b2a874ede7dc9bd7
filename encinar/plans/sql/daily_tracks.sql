-- Points, path length and elevation span per UTC day of the GPS log.
WITH w AS (
  SELECT CAST(time AS DATE) AS day, lat, lon, ele,
    lag(lat) OVER (PARTITION BY CAST(time AS DATE) ORDER BY time, ID) AS plat,
    lag(lon) OVER (PARTITION BY CAST(time AS DATE) ORDER BY time, ID) AS plon
  FROM waypoints
)
SELECT day, count(*) AS n_points,
  coalesce(sum(CASE WHEN plat IS NOT NULL THEN 2 * 6371008.8 * asin(sqrt(least(1,
    pow(sin((radians(lat) - radians(plat)) / 2), 2) +
    cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) END), 0) AS track_m,
  min(ele) AS min_ele, max(ele) AS max_ele
FROM w GROUP BY day
