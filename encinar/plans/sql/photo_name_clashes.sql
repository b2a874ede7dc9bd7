-- File names found in two or more listed paths.
WITH p AS (
  SELECT split_part(path, '/', 2) AS folder, split_part(path, '/', 3) AS file, path
  FROM photo_files WHERE len(string_split(path, '/')) = 3
)
SELECT file, count(DISTINCT path) AS n_paths, list_sort(list_distinct(list(folder))) AS folders
FROM p GROUP BY file HAVING count(DISTINCT path) >= 2
