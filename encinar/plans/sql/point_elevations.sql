-- Grid elevation for every record of the three sources.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
), p AS (
  SELECT 'specimens' AS source, gbifID AS record_id,
    CASE WHEN regexp_matches(trim(decimalLongitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(decimalLongitude) AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(trim(decimalLatitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(decimalLatitude) AS DOUBLE) END AS lat
  FROM specimens
  UNION ALL
  SELECT 'literature', record_id,
    CASE WHEN regexp_matches(trim(LONGITUD), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(LONGITUD) AS DOUBLE) END,
    CASE WHEN regexp_matches(trim(LATITUD), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(LATITUD) AS DOUBLE) END
  FROM literature
  UNION ALL
  SELECT 'citizen', id, longitude, latitude FROM o
)
SELECT p.source, p.record_id, p.lon, p.lat, c.elevation
FROM p LEFT JOIN elevation_cells c
  ON c.cell_x = CAST(floor((p.lon + 102.3) / 0.01) AS BIGINT) AND c.cell_y = CAST(floor((p.lat - 19.7) / 0.01) AS BIGINT)
