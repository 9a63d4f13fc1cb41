-- Each person's last clinical visit at each of thirteen month ends, and the moves between them.
-- uses: mapped_locations
WITH standings AS (
    SELECT
        person_id,
        location_id,
        month_end,
        coalesce(rtc_date, encounter_datetime + INTERVAL 28 DAY) AS due,
        CASE
            WHEN death_date < date_trunc('month', month_end) THEN 'dead'
            WHEN transfer_out_date < date_trunc('month', month_end) THEN 'transfer_out'
            WHEN due + INTERVAL 91 DAY <= month_end THEN 'ltfu'
            WHEN due + INTERVAL 29 DAY <= month_end THEN 'defaulter'
            ELSE 'active'
        END AS status
    FROM (SELECT last_day(DATE '2022-04-01' + to_months(range::INT)) AS month_end FROM range(13))
    JOIN hiv_summary ON encounter_datetime::DATE <= month_end
    WHERE is_clinical_encounter = 1
    QUALIFY row_number() OVER (
        PARTITION BY person_id, month_end ORDER BY encounter_datetime DESC, encounter_id DESC
    ) = 1
)
SELECT
    now.month_end,
    SiteCode,
    coalesce(earlier.status, 'none') AS previous_status,
    now.status,
    count(*) AS patients
FROM standings now
JOIN mapped_locations m ON m.location_id = now.location_id
LEFT JOIN standings earlier
    ON earlier.person_id = now.person_id AND last_day(earlier.month_end + 1) = now.month_end
WHERE now.month_end >= '2022-05-31'
GROUP BY ALL
