-- Literature epithets updated to the accepted name that the catalogue points to.
WITH t AS (
  SELECT NULLIF(trim(ID_SP), '') AS ID_SP, NULLIF(trim(status), '') AS status,
    NULLIF(trim(specificEpithet), '') AS specificEpithet, NULLIF(trim(accepted_id), '') AS accepted_id
  FROM taxa
), best AS (
  SELECT specificEpithet, ID_SP AS matched_id, accepted_id FROM (
    SELECT *, row_number() OVER (PARTITION BY specificEpithet ORDER BY
      CASE status WHEN 'ACCEPTED' THEN 0 WHEN 'SYNONYM' THEN 1 ELSE 2 END,
      CASE WHEN regexp_matches(ID_SP, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(ID_SP AS DOUBLE) END NULLS LAST,
      ID_SP COLLATE "C" NULLS LAST) AS rn
    FROM t WHERE specificEpithet IS NOT NULL) WHERE rn = 1
), acc AS (
  SELECT ID_SP, min(specificEpithet COLLATE "C") AS specificEpithet FROM t WHERE status = 'ACCEPTED' GROUP BY ID_SP
), l AS (
  SELECT record_id, coalesce(NULLIF(trim(epiteto_aceptado), ''), NULLIF(trim(specificEpithet), '')) AS epithet FROM literature
)
SELECT l.record_id, l.epithet, b.matched_id, coalesce(a.specificEpithet, l.epithet) AS accepted_epithet,
  coalesce(coalesce(a.specificEpithet, l.epithet) IS DISTINCT FROM l.epithet, false) AS changed
FROM l LEFT JOIN best b ON l.epithet = b.specificEpithet LEFT JOIN acc a ON b.accepted_id = a.ID_SP
