-- Records awaiting coordinates per branch and the reviewed share of citizen records.
WITH s AS (
  SELECT * FROM specimens WHERE NULLIF(trim(basisOfRecord), '') = 'PRESERVED_SPECIMEN'
), o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
)
SELECT 'specimens' AS branch, count(*) AS n_records,
  count(*) FILTER (WHERE NOT (coalesce(regexp_matches(trim(decimalLongitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false)
                          AND coalesce(regexp_matches(trim(decimalLatitude), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false))) AS n_awaiting_coords,
  CAST(NULL AS DOUBLE) AS reviewed_share FROM s
UNION ALL
SELECT 'literature', count(*),
  count(*) FILTER (WHERE NOT (coalesce(regexp_matches(trim(LONGITUD), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false)
                          AND coalesce(regexp_matches(trim(LATITUD), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false))),
  CAST(NULL AS DOUBLE) FROM literature
UNION ALL
SELECT 'citizen', count(*), count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude)),
  count(*) FILTER (WHERE quality_grade = 'research') * 1e2 / count(*) FROM o
