-- The locations that have a site.
SELECT location_id, mfl_code AS SiteCode, facility AS FacilityName
FROM site_location
WHERE mfl_code IS NOT NULL
