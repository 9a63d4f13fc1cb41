-- The master table's active patients against the snapshot's, site by site.
-- uses: patient_care_status, mapped_locations
WITH master AS (FROM patient_care_status WHERE StatusAtCCC = 'active' AND SiteCode IS NOT NULL),
frozen AS (
    FROM monthly_snapshot
    JOIN mapped_locations USING (location_id)
    WHERE end_date = '2023-04-30' AND on_art_this_month = 1 AND status ILIKE 'active'
)
SELECT
    coalesce(m.SiteCode, f.SiteCode) AS SiteCode,
    count(*) FILTER (PatientPK = person_id) AS in_both,
    count(*) FILTER (person_id IS NULL) AS only_in_master,
    count(*) FILTER (PatientPK IS NULL) AS only_in_snapshot
FROM master m
FULL JOIN frozen f ON f.person_id = m.PatientPK AND f.SiteCode = m.SiteCode
GROUP BY 1
