-- Newest version of each observation id.
SELECT id, observed_on, time_observed_at, created_at, updated_at, user_login, quality_grade,
       place_guess, latitude, longitude, positional_accuracy, scientific_name, url
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM observations)
WHERE rn = 1
