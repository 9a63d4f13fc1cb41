-- Consecutive clinical visits at different sites, leaving out visits in transit.
-- uses: summary_encounters, mapped_locations
SELECT
    SiteCode AS from_site,
    to_site,
    count(*) AS moves,
    count(transfer_out_date) AS documented,
    count(DISTINCT person_id) AS patients
FROM (
    SELECT
        *,
        lead(SiteCode) OVER (PARTITION BY person_id ORDER BY encounter_datetime, encounter_id)
            AS to_site
    FROM summary_encounters
    JOIN mapped_locations USING (location_id)
    WHERE is_clinical_encounter = 1
        AND coalesce(visit_type, 0) NOT IN (23, 24, 43, 80, 118, 119, 120, 123, 124, 129)
)
WHERE to_site <> SiteCode
GROUP BY ALL
