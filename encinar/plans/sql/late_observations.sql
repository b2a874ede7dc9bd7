-- Current observations created more than 365 days after the day they were made.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations) WHERE rn = 1
)
SELECT id, observed_on, created_at,
       CAST(date_diff('day', observed_on, CAST(created_at AS DATE)) AS INTEGER) AS lag_days
FROM o
WHERE observed_on IS NOT NULL AND created_at > CAST(observed_on AS TIMESTAMPTZ) + INTERVAL 365 DAY
