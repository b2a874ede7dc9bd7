-- Export rows per trimmed record type and whether the herbarium filter keeps them.
SELECT NULLIF(trim(basisOfRecord), '') AS basisOfRecord, count(*) AS n,
       coalesce(NULLIF(trim(basisOfRecord), '') = 'PRESERVED_SPECIMEN', false) AS kept
FROM specimens GROUP BY 1
