-- The indicators of every site in April 2023 and in every month of the snapshot.
WITH months AS (SELECT end_date FROM monthly_snapshot UNION SELECT DATE '2023-04-30')
SELECT
    grid.end_date,
    grid.mfl_code AS MFL_CODE,
    count(*) FILTER (now.started_art_this_month = 1) AS TX_NEW,
    count(*) FILTER (now.on_art_this_month = 1 AND now.status ILIKE 'active') AS TX_CURR,
    count(*) FILTER (earlier.on_art_this_month = 0 AND now.on_art_this_month = 1) AS TX_RTT,
    count(*) FILTER (earlier.on_art_this_month = 1 AND now.on_art_this_month = 0) AS TX_ML,
    (
        (2000000 * count(*) FILTER (now.vl_suppressed_12_month_cohort = 1) + count(*))
        // (2 * count(*)) * 0.0001
    )::DECIMAL(10, 4) AS TX_PVLS,
    count(*) FILTER (now.days_since_rtc_date <= -90) AS MMD,
    count(*) FILTER (now.on_art_this_month = 1 AND now.enrollment_date >= grid.end_date - 365)
        AS RETENTION_ON_ART_12_MONTHS,
    count(*) FILTER (now.vl_suppressed_12_month_cohort = 1) AS RETENTION_ON_ART_VL_1000_12_MONTHS
FROM (
    SELECT mfl_code, unnest((SELECT list(end_date) FROM months)) AS end_date
    FROM (SELECT DISTINCT mfl_code FROM site_location WHERE mfl_code IS NOT NULL)
) grid
LEFT JOIN (FROM monthly_snapshot JOIN site_location USING (location_id)) now
    ON now.mfl_code = grid.mfl_code AND now.end_date = grid.end_date
LEFT JOIN monthly_snapshot earlier
    ON earlier.person_id = now.person_id
    AND earlier.end_date = now.end_date - day(now.end_date)::INT
GROUP BY grid.end_date, grid.mfl_code
