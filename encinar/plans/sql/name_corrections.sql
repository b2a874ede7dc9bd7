-- Every name without a catalogue entry against every entry, the closest one kept.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
), raw AS (
  SELECT coalesce(NULLIF(trim(epiteto_aceptado), ''), NULLIF(trim(specificEpithet), '')) AS name FROM literature
  UNION ALL SELECT regexp_extract_all(nfc_normalize(scientific_name), '[\p{L}\p{N}]+')[2] FROM o
  UNION ALL SELECT Nombre_cientifico FROM individuals
), names AS (
  SELECT trim(lower(nfc_normalize(name))) AS name, count(*) AS n_records FROM raw WHERE trim(name) <> '' GROUP BY 1
), catalogue AS (SELECT DISTINCT trim(lower(nfc_normalize(specificEpithet))) AS entry FROM taxa WHERE trim(specificEpithet) <> '')
SELECT name, any_value(n_records) AS n_records, arg_min(entry, (levenshtein(name, entry), entry)) AS suggestion,
  min(levenshtein(name, entry))::INTEGER AS distance
FROM names, catalogue WHERE name NOT IN (SELECT entry FROM catalogue) GROUP BY name
