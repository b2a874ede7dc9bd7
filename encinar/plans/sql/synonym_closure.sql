-- Each taxonomy row followed through accepted ids to its final accepted row.
WITH RECURSIVE t AS (
  SELECT row_number() OVER () AS rid, NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(status), '') AS status,
    NULLIF(trim(genero), '') AS genero, NULLIF(trim(specificEpithet), '') AS specificEpithet,
    NULLIF(trim(author), '') AS author, NULLIF(trim(yearAuth), '') AS yearAuth,
    NULLIF(trim(Limite_altitudinal_min), '') AS lmin, NULLIF(trim(Limite_altitudinal_max), '') AS lmax,
    NULLIF(trim(SINONIMIA), '') AS SINONIMIA, NULLIF(trim(ENDEMICIDAD), '') AS ENDEMICIDAD,
    NULLIF(trim(ESTATUS_NOM), '') AS ESTATUS_NOM, NULLIF(trim(ESTATUS_IUCN), '') AS ESTATUS_IUCN,
    NULLIF(trim(accepted_id), '') AS accepted_id
  FROM taxa
), pref AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID_SP ORDER BY
      CASE status WHEN 'ACCEPTED' THEN 0 WHEN 'SYNONYM' THEN 1 ELSE 2 END,
      CASE WHEN regexp_matches(ID_SP, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(ID_SP AS DOUBLE) END NULLS LAST) AS rn
    FROM t WHERE ID_SP IS NOT NULL) WHERE rn = 1
), start AS (
  SELECT t.*, (p.ID_SP IS NOT NULL AND (t.status, t.genero, t.specificEpithet, t.author, t.yearAuth, t.lmin, t.lmax, t.SINONIMIA,
      t.ENDEMICIDAD, t.ESTATUS_NOM, t.ESTATUS_IUCN, t.accepted_id) IS NOT DISTINCT FROM
      (p.status, p.genero, p.specificEpithet, p.author, p.yearAuth, p.lmin, p.lmax, p.SINONIMIA,
      p.ENDEMICIDAD, p.ESTATUS_NOM, p.ESTATUS_IUCN, p.accepted_id)) AS is_pref
  FROM t LEFT JOIN pref p ON t.ID_SP = p.ID_SP
), walk(rid, cur, hops, seen, done, final_id) AS (
  SELECT rid, accepted_id, 0,
    CASE WHEN is_pref THEN [ID_SP] ELSE CAST([] AS VARCHAR[]) END,
    status = 'ACCEPTED' OR accepted_id IS NULL,
    CASE WHEN status = 'ACCEPTED' THEN ID_SP END
  FROM start
  UNION ALL
  SELECT w.rid, p.accepted_id,
    w.hops + CASE WHEN p.ID_SP IS NOT NULL THEN 1 ELSE 0 END,
    list_append(w.seen, w.cur),
    p.ID_SP IS NULL OR list_contains(w.seen, w.cur) OR p.status = 'ACCEPTED' OR p.accepted_id IS NULL,
    CASE WHEN p.ID_SP IS NOT NULL AND NOT list_contains(w.seen, w.cur) AND p.status = 'ACCEPTED' THEN w.cur END
  FROM walk w LEFT JOIN pref p ON w.cur = p.ID_SP
  WHERE NOT w.done
)
SELECT s.ID_SP, s.status, s.specificEpithet, w.final_id, CAST(w.hops AS INTEGER) AS hops
FROM start s JOIN walk w ON s.rid = w.rid AND w.done
