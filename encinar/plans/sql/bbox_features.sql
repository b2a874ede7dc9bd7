-- Features whose vertex bounds meet the study envelope.
WITH f AS (
  SELECT 'boundaries' AS layer, feature_id, flatten(flatten(geometry)) AS v FROM boundaries
  UNION ALL
  SELECT 'land_cover', feature_id, flatten(flatten(geometry)) FROM land_cover
), b AS (
  SELECT layer, feature_id, list_min(list_transform(v, lambda p: p[1])) AS xmin, list_min(list_transform(v, lambda p: p[2])) AS ymin,
    list_max(list_transform(v, lambda p: p[1])) AS xmax, list_max(list_transform(v, lambda p: p[2])) AS ymax FROM f
)
SELECT * FROM b WHERE xmax >= -11450512.790618 AND xmin <= -11010235.507756 AND ymax >= 2246922.5681568 AND ymin <= 2508031.4567426
