-- Activity per observer over current observations, ranked by observations.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
), g AS (
  SELECT user_login, count(*) AS n_observations, count(*) FILTER (WHERE quality_grade = 'research') AS n_research,
    count(DISTINCT NULLIF(regexp_replace(trim(scientific_name), '\s+', ' ', 'g'), '')) AS n_names,
    min(observed_on) AS first_observed, max(observed_on) AS last_observed
  FROM o GROUP BY user_login
)
SELECT *, CAST(row_number() OVER (ORDER BY n_observations DESC, user_login COLLATE "C") AS INTEGER) AS position FROM g
