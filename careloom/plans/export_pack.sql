-- The manifest of the standard pack, counted from the extracts.
-- uses: patient_extract, visit_extract, art_extract, status_extract, pharmacy_extract
-- uses: lab_extract, baseline_extract, covid_extract, defaulter_tracing_extract, gbv_extract
-- uses: facility_indicators
WITH exported (export_name, site) AS (
    SELECT 'export_patients', SiteCode FROM patient_extract
    UNION ALL SELECT 'export_visits', SiteCode FROM visit_extract WHERE year(VisitDate) >= 1997
    UNION ALL SELECT 'export_art', SiteCode FROM art_extract WHERE StartARTDate <= LastVisit
    UNION ALL SELECT 'export_status', SiteCode FROM status_extract
    UNION ALL SELECT 'export_pharmacy', SiteCode FROM pharmacy_extract
        WHERE year(DispenseDate) >= 1997
    UNION ALL SELECT 'export_labs', SiteCode FROM lab_extract
    UNION ALL SELECT 'export_baselines', SiteCode FROM baseline_extract
    UNION ALL SELECT 'export_covid', p.SiteCode FROM covid_extract
        JOIN patient_extract p USING (PatientPK)
    UNION ALL SELECT 'export_defaulter_tracing', SiteCode FROM defaulter_tracing_extract
    UNION ALL SELECT 'export_gbv', SiteCode FROM gbv_extract
    UNION ALL SELECT 'export_indicators', unnest(repeat([MFL_CODE], 8)) FROM facility_indicators
),
switches (enabled, export_name) AS (
    SELECT true, unnest([
        'export_patients', 'export_visits', 'export_art', 'export_status', 'export_pharmacy',
        'export_labs', 'export_baselines', 'export_covid', 'export_defaulter_tracing',
        'export_gbv', 'export_indicators'
    ])
    UNION ALL SELECT false, unnest([
        'export_ipt', 'export_depression', 'export_adherence', 'export_alcohol',
        'export_allergy_chronic', 'export_contacts', 'export_ovc', 'export_adverse_events'
    ])
)
SELECT
    export_batch,
    export_name,
    enabled,
    count(site) AS row_count,
    count(DISTINCT site) AS site_count
FROM (SELECT *, unnest([1, 2, 3, 4]) AS export_batch FROM switches)
LEFT JOIN (
    FROM exported
    JOIN (SELECT DISTINCT mfl_code AS site, export_batch FROM site_location) USING (site)
) USING (export_batch, export_name)
GROUP BY ALL
