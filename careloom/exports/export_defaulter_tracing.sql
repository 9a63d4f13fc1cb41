-- The selected sites' outreach contacts.
-- uses: defaulter_tracing_extract, selected_sites
SELECT
    PatientPK, SiteCode, PatientID, FacilityName, VisitID, VisitDate,
    SiteCode AS FacilityId,
    VisitID AS EncounterId,
    TracingType, TracingOutcome, AttemptNumber, CauseOfDeath, Comments,
    strftime(BookingDate, '%Y-%m-%d') AS BookingDate
FROM defaulter_tracing_extract
WHERE SiteCode IN (FROM selected_sites)
