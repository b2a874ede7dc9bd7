-- Records of two sources with the same species and day, at most a kilometre apart.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
), raw AS (
  SELECT 1 AS rank, 'specimens' AS source, s.gbifID AS id, trim(t.specificEpithet) AS species,
    TRY_CAST(concat(trim(s.year), '-', trim(s.month), '-', trim(s.day)) AS DATE) AS date,
    trim(s.decimalLongitude) AS lon_text, trim(s.decimalLatitude) AS lat_text
  FROM specimens s JOIN taxa t ON NULLIF(trim(s.ID_SP), '') IS NOT DISTINCT FROM NULLIF(trim(t.ID_SP), '') AND trim(t.status) = 'ACCEPTED'
  WHERE trim(s.basisOfRecord) = 'PRESERVED_SPECIMEN'
  UNION ALL
  SELECT 2, 'literature', record_id, COALESCE(NULLIF(trim(epiteto_aceptado), ''), trim(specificEpithet)),
    CAST(try_strptime(trim(FECHA_DE_REGISTRO), '%d/%m/%Y') AS DATE), trim(LONGITUD), trim(LATITUD)
  FROM literature
  UNION ALL
  SELECT 3, 'citizen', id, regexp_extract_all(scientific_name, '[\p{L}\p{N}]+')[2], observed_on,
    CAST(longitude AS VARCHAR), CAST(latitude AS VARCHAR)
  FROM o
), p AS (
  SELECT DISTINCT rank, source, id, regexp_replace(species, 'eduardii$', 'eduardi') AS species, date,
    CASE WHEN regexp_matches(lon_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(lon_text AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(lat_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(lat_text AS DOUBLE) END AS lat
  FROM raw
), pairs AS (
  SELECT a.source AS source_a, a.id AS id_a, b.source AS source_b, b.id AS id_b, a.species, a.date,
    2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
  FROM p a JOIN p b ON a.species = b.species AND a.date = b.date AND a.rank < b.rank
  WHERE abs(a.lon) <= 180 AND abs(b.lon) <= 180 AND abs(a.lat) <= 90 AND abs(b.lat) <= 90
)
SELECT * FROM pairs WHERE distance_m <= 1000
