-- The indicators of every month of the snapshot.
-- uses: monthly_indicators
SELECT * FROM monthly_indicators WHERE end_date IN (SELECT end_date FROM monthly_snapshot)
