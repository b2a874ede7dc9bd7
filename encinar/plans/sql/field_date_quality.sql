-- Collection dates that parse from leading y-m-d digits, that do not, and that are blank.
WITH d AS (
  SELECT site, Fecha_colecta AS t,
    CASE WHEN regexp_matches(trim(Fecha_colecta), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
      try_strptime(regexp_extract(trim(Fecha_colecta), '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%-m-%-d') END AS dt
  FROM individuals
)
SELECT site, count(*) AS n_rows, count(dt) AS n_parsed,
       count(*) FILTER (WHERE t IS NOT NULL AND dt IS NULL) AS n_unparsed,
       count(*) FILTER (WHERE t IS NULL) AS n_blank
FROM d GROUP BY site
