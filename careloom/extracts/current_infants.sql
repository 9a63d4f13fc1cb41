-- Each infant's current summary row, if it is at a site.
-- uses: mapped_locations
SELECT *
FROM (
    FROM infant_summary
    WHERE is_clinical_encounter = 1 AND next_clinical_datetime_hiv IS NULL
    QUALIFY row_number()
        OVER (PARTITION BY person_id ORDER BY encounter_datetime DESC, encounter_id DESC) = 1
)
JOIN mapped_locations USING (location_id)
