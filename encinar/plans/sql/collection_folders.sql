-- Listing rows with exactly three path parts.
SELECT split_part(path, '/', 1) AS root, split_part(path, '/', 2) AS codigo_colecta,
       split_part(path, '/', 3) AS files, path AS id
FROM photo_files WHERE len(string_split(path, '/')) = 3
