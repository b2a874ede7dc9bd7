-- State of every observation at the start and end of each pair of months, compared.
WITH v AS (
  SELECT DISTINCT id, updated_at, scientific_name, quality_grade,
    make_date(year(updated_at AT TIME ZONE 'UTC'), 2 * ((month(updated_at AT TIME ZONE 'UTC') - 1) // 2) + 1, 1) AS period
  FROM observations
), periods AS (SELECT DISTINCT period FROM v),
state AS (
  SELECT q.period, v.id, arg_max(struct_pack(n := scientific_name, g := quality_grade), v.updated_at) AS now,
    arg_max(struct_pack(n := scientific_name, g := quality_grade), v.updated_at) FILTER (v.period < q.period) AS was
  FROM periods q JOIN v ON v.period <= q.period GROUP BY 1, 2
)
SELECT period AS period_start, count(*) FILTER (was IS NULL) AS n_new,
  count(*) FILTER (was IS NOT NULL AND now.n IS DISTINCT FROM was.n) AS n_renamed,
  count(*) FILTER (was IS NOT NULL AND now.g IS DISTINCT FROM was.g) AS n_regraded,
  count(*) AS n_total, count(*) FILTER (now.g = 'research') AS n_research
FROM state GROUP BY period
