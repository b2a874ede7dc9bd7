-- Photos named by field records but not listed, and listed photos no record names.
WITH p AS (
  SELECT split_part(path, '/', 3) AS file, path
  FROM photo_files WHERE len(string_split(path, '/')) = 3
), named AS (
  SELECT IMG_haz, count(*) AS n FROM individuals WHERE IMG_haz IS NOT NULL GROUP BY IMG_haz
)
SELECT 'missing_photo' AS kind, IMG_haz AS name, n FROM named
WHERE IMG_haz NOT IN (SELECT file FROM p)
UNION ALL
SELECT 'unreferenced_photo' AS kind, path AS name, CAST(1 AS BIGINT) AS n FROM p
WHERE file NOT IN (SELECT IMG_haz FROM named)
