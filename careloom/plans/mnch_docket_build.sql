-- The rows of each mother-and-child extract per site.
-- uses: mnch_patient_extract, mnch_art_extract, infant_extract, mother_baby_extract
SELECT extract_name, SiteCode, count(*) AS row_count
FROM (
    SELECT 'mnch_patient_extract', SiteCode FROM mnch_patient_extract
    UNION ALL SELECT 'mnch_art_extract', SiteCode FROM mnch_art_extract
    UNION ALL SELECT 'infant_extract', SiteCode FROM infant_extract
    UNION ALL SELECT 'mother_baby_extract', SiteCode FROM mother_baby_extract
) AS extracts (extract_name, SiteCode)
GROUP BY ALL
