-- Each patient's site and status.
-- uses: current_summary
SELECT
    c.person_id AS PatientPK,
    c.encounter_id AS VisitID,
    counted.mfl_code AS SiteCode,
    counted.facility AS FacilityName,
    c.due AS DueDate,
    c.overdue AS DaysLate,
    c.standing AS StatusAtCCC
FROM current_summary c
JOIN site_location counted ON counted.location_id = if(
    c.visit_type IN (23, 24, 43, 80, 118, 119, 120, 123, 124, 129),
    c.last_non_transit_location_id,
    c.location_id
)
WHERE c.location_id IN (SELECT location_id FROM site_location WHERE mfl_code IS NOT NULL)
    AND c.last_non_transit_location_id IN (SELECT location_id FROM site_location)
