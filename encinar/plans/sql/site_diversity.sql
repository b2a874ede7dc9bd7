-- Shannon, Simpson and Chao1 per field site, from each species' share of trees.
WITH s AS (
  SELECT site, regexp_replace(lower(trim(Nombre_cientifico)), 'eduardii$', 'eduardi') AS sp, count(*) AS n
  FROM individuals WHERE trim(Nombre_cientifico) <> '' GROUP BY 1, 2
), p AS (SELECT *, n / sum(n) OVER (PARTITION BY site) AS p FROM s)
SELECT site, sum(n)::BIGINT AS n_trees, count(*) AS n_species, abs(sum(p * ln(p))) AS shannon, 1 - sum(p * p) AS simpson,
  count(*) + count(*) FILTER (n = 1) * (count(*) FILTER (n = 1) - 1) / (2 * (count(*) FILTER (n = 2) + 1)) AS chao1
FROM p GROUP BY site
