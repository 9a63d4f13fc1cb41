-- The blank rows of the selected sites' patients.
-- uses: adverse_event_extract, selected_sites
SELECT *
FROM adverse_event_extract
WHERE SiteCode IN (FROM selected_sites)
