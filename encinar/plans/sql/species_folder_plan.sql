-- Species folders needed by matched photos and whether each already exists in the store.
WITH ind AS (
  SELECT regexp_replace(NULLIF(trim(Nombre_cientifico), ''), 'eduardii$', 'eduardi') AS ESPECIE,
    NULLIF(trim(IMG_haz), '') AS FOTOGRAFIA
  FROM individuals
), t AS (SELECT NULLIF(trim(specificEpithet), '') AS ep FROM taxa WHERE NULLIF(trim(status), '') = 'ACCEPTED'),
fr AS (SELECT ind.* FROM ind LEFT JOIN t ON ind.ESPECIE IS NOT DISTINCT FROM t.ep WHERE ind.ESPECIE IS NOT NULL),
p AS (
  SELECT split_part(path, '/', 3) AS file, path FROM photo_files WHERE len(string_split(path, '/')) = 3
), m AS (SELECT 'Q.' || fr.ESPECIE AS nombre_carpeta, p.path FROM fr JOIN p ON fr.FOTOGRAFIA = p.file),
have AS (SELECT DISTINCT split_part(path, '/', 2) AS folder FROM photo_files WHERE len(string_split(path, '/')) >= 3)
SELECT nombre_carpeta, count(DISTINCT path) AS n_photos, nombre_carpeta IN (SELECT folder FROM have) AS exists
FROM m GROUP BY nombre_carpeta
