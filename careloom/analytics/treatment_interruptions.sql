-- Each gap of over 28 days, joined to the outreach contacts within it.
-- uses: summary_encounters
WITH taken AS (FROM summary_encounters WHERE encounter_datetime <= '2023-04-30'),
gaps AS (
    SELECT
        person_id,
        encounter_id,
        transfer_out_date,
        coalesce(rtc_date, encounter_datetime + INTERVAL 28 DAY) AS due_date,
        lead(encounter_datetime)
            OVER (PARTITION BY person_id ORDER BY encounter_datetime, encounter_id) AS returned_at,
        coalesce(returned_at, TIMESTAMP '2023-04-30') AS gap_end,
        ((epoch_us(gap_end) - epoch_us(due_date)) // 86400000000)::INT AS days_late,
        person_id IN (SELECT person_id FROM taken WHERE death_date IS NOT NULL) AS has_died
    FROM taken
    WHERE is_clinical_encounter = 1
)
SELECT
    g.person_id,
    g.encounter_id,
    g.due_date,
    g.returned_at,
    g.days_late,
    count(o.encounter_id) AS outreach_attempts,
    min(o.encounter_datetime) AS first_outreach_at,
    CASE
        WHEN g.returned_at IS NOT NULL THEN 'returned'
        WHEN g.has_died THEN 'dead'
        ELSE if(g.transfer_out_date IS NULL, 'missing', 'transfer_out')
    END AS outcome
FROM gaps g
LEFT JOIN (FROM taken WHERE encounter_type = 21) o ON o.person_id = g.person_id
    AND o.encounter_datetime > g.due_date
    AND o.encounter_datetime <= g.gap_end
WHERE g.days_late > 28
GROUP BY ALL
