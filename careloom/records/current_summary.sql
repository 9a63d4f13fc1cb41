-- Each person's current summary row, with their status at the end of April 2023.
SELECT
    *,
    coalesce(rtc_date, encounter_datetime + INTERVAL 28 DAY) AS due,
    ((epoch_us(TIMESTAMP '2023-04-30') - epoch_us(due)) // 86400000000)::INT AS overdue,
    CASE
        WHEN death_date < '2023-04-01' THEN 'dead'
        WHEN transfer_out_date < '2023-04-01' THEN 'transfer_out'
        WHEN overdue > 90 THEN 'ltfu'
        WHEN overdue > 28 THEN 'defaulter'
        ELSE 'active'
    END AS standing
FROM hiv_summary
WHERE is_clinical_encounter = 1 AND next_clinical_datetime_hiv IS NULL
QUALIFY row_number()
    OVER (PARTITION BY person_id ORDER BY encounter_datetime DESC, encounter_id DESC) = 1
