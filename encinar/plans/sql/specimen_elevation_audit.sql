-- Preserved specimens with their accepted taxon, stated elevation, per-id mean and
-- sample deviation, and the three-valued elevation flag.
WITH s AS (
  SELECT gbifID, NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(elevation_y), '') AS elev_t
  FROM specimens
  WHERE NULLIF(trim(basisOfRecord), '') = 'PRESERVED_SPECIMEN'
), t AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(specificEpithet), '') AS specificEpithet,
         NULLIF(trim(Limite_altitudinal_min), '') AS lo_t, NULLIF(trim(Limite_altitudinal_max), '') AS hi_t
  FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED'
), j AS (
  SELECT s.gbifID, s.ID_SP, t.specificEpithet,
    CASE WHEN regexp_matches(s.elev_t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(s.elev_t AS DOUBLE) END AS elevation,
    CASE WHEN regexp_matches(t.lo_t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t.lo_t AS DOUBLE) END AS min_elev,
    CASE WHEN regexp_matches(t.hi_t, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t.hi_t AS DOUBLE) END AS max_elev
  FROM s LEFT JOIN t ON s.ID_SP IS NOT DISTINCT FROM t.ID_SP
), st AS (
  SELECT ID_SP, avg(elevation) AS mean_elev, stddev_samp(elevation) AS tol FROM j GROUP BY ID_SP
)
SELECT j.gbifID, j.ID_SP, j.specificEpithet, j.elevation, j.min_elev, j.max_elev, st.mean_elev, st.tol,
  CAST(CASE
    WHEN j.elevation >= j.min_elev AND j.elevation <= j.max_elev THEN 1
    WHEN NOT (j.elevation >= j.min_elev AND j.elevation <= j.max_elev)
         AND (j.elevation >= j.min_elev - st.tol AND j.elevation <= j.max_elev + st.tol) THEN 2
    WHEN NOT (j.elevation >= j.min_elev AND j.elevation <= j.max_elev)
         AND NOT (j.elevation >= j.min_elev - st.tol AND j.elevation <= j.max_elev + st.tol) THEN 0
  END AS INTEGER) AS inRange
FROM j LEFT JOIN st ON j.ID_SP IS NOT DISTINCT FROM st.ID_SP
