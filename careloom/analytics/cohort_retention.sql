-- Every starter in every month since, with that month's snapshot row if there is one.
SELECT
    cohort_month,
    end_date,
    date_diff('month', cohort_month, end_date)::INT AS months_since_start,
    count(*) AS cohort_size,
    count(*) FILTER (on_art_this_month = 1 AND status ILIKE 'active') AS retained,
    count(*) FILTER (lower(status) = 'dead') AS dead,
    count(*) FILTER (lower(status) = 'transfer_out') AS transferred,
    count(*) FILTER (m.person_id IS NULL) AS missing,
    (
        (2000000 * retained + cohort_size - transferred)
        // nullif(2 * (cohort_size - transferred), 0) * 0.0001
    )::DECIMAL(10, 4) AS retention_percent
FROM (
    SELECT person_id, min(end_date) AS cohort_month
    FROM monthly_snapshot
    WHERE started_art_this_month = 1
    GROUP BY person_id
)
JOIN (SELECT DISTINCT end_date FROM monthly_snapshot) ON end_date >= cohort_month
LEFT JOIN monthly_snapshot m USING (person_id, end_date)
GROUP BY cohort_month, end_date
