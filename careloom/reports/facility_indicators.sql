-- The indicators of April 2023.
-- uses: monthly_indicators
SELECT * EXCLUDE (end_date), end_date AS LAST_ENCOUNTER_CREATE_DATE
FROM monthly_indicators
WHERE end_date = '2023-04-30'
