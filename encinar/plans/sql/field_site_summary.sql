-- Trees, species, photos and date span per field site.
WITH d AS (
  SELECT site, IMG_haz,
    NULLIF(regexp_replace(lower(trim(Nombre_cientifico)), 'eduardii$', 'eduardi'), '') AS sp,
    CASE WHEN regexp_matches(trim(Fecha_colecta), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
      CAST(try_strptime(regexp_extract(trim(Fecha_colecta), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%-m-%-d') AS DATE) END AS dt
  FROM individuals
)
SELECT site, count(*) AS n_individuals, count(DISTINCT sp) AS n_species, count(IMG_haz) AS n_with_photo,
       min(dt) AS first_date, max(dt) AS last_date
FROM d GROUP BY site
