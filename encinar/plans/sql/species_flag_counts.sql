-- Preserved specimens per species id and elevation flag.
WITH s AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(elevation_y), '') AS elev_t
  FROM specimens WHERE NULLIF(trim(basisOfRecord), '') = 'PRESERVED_SPECIMEN'
), t AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(specificEpithet), '') AS specificEpithet,
         NULLIF(trim(Limite_altitudinal_min), '') AS lo_t, NULLIF(trim(Limite_altitudinal_max), '') AS hi_t
  FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED'
), j AS (
  SELECT s.ID_SP, t.specificEpithet,
    CASE WHEN regexp_matches(s.elev_t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(s.elev_t AS DOUBLE) END AS e,
    CASE WHEN regexp_matches(t.lo_t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t.lo_t AS DOUBLE) END AS lo,
    CASE WHEN regexp_matches(t.hi_t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t.hi_t AS DOUBLE) END AS hi
  FROM s LEFT JOIN t ON s.ID_SP IS NOT DISTINCT FROM t.ID_SP
), st AS (SELECT ID_SP, stddev_samp(e) AS tol FROM j GROUP BY ID_SP),
f AS (
  SELECT j.ID_SP, j.specificEpithet, CAST(CASE
    WHEN e >= lo AND e <= hi THEN 1
    WHEN NOT (e >= lo AND e <= hi) AND (e >= lo - tol AND e <= hi + tol) THEN 2
    WHEN NOT (e >= lo AND e <= hi) AND NOT (e >= lo - tol AND e <= hi + tol) THEN 0 END AS INTEGER) AS inRange
  FROM j LEFT JOIN st ON j.ID_SP IS NOT DISTINCT FROM st.ID_SP
)
SELECT ID_SP, min(specificEpithet) AS specificEpithet, inRange, count(*) AS n_records
FROM f GROUP BY ID_SP, inRange
