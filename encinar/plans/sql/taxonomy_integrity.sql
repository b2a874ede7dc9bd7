-- Repeated ids, dangling accepted ids and unusable limits in the taxonomy sheet.
WITH t AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(status), '') AS status,
    NULLIF(trim(accepted_id), '') AS accepted_id,
    CASE WHEN regexp_matches(trim(Limite_altitudinal_min), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(Limite_altitudinal_min) AS DOUBLE) END AS lo,
    CASE WHEN regexp_matches(trim(Limite_altitudinal_max), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(Limite_altitudinal_max) AS DOUBLE) END AS hi
  FROM taxa
)
SELECT ID_SP, 'repeated_id' AS problem, count(*) AS n_rows FROM t GROUP BY ID_SP HAVING count(*) > 1
UNION ALL
SELECT ID_SP, 'dangling_accepted_id', count(*) FROM t
WHERE accepted_id IS NOT NULL AND accepted_id NOT IN (SELECT ID_SP FROM t WHERE status = 'ACCEPTED' AND ID_SP IS NOT NULL)
GROUP BY ID_SP
UNION ALL
SELECT ID_SP, 'bad_limits', count(*) FROM t
WHERE status = 'ACCEPTED' AND (lo IS NULL OR hi IS NULL OR lo > hi) GROUP BY ID_SP
