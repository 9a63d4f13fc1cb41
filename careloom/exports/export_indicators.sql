-- The selected sites' indicators in long form.
-- uses: facility_indicators, selected_sites
SELECT MFL_CODE::INT AS SiteCode, INDICATOR, INDICATOR_VALUE, DATE '2023-04-30' AS INDICATOR_DATE
FROM (
    UNPIVOT (SELECT COLUMNS(*)::TEXT FROM facility_indicators)
    ON COLUMNS(* EXCLUDE (MFL_CODE, LAST_ENCOUNTER_CREATE_DATE))
    INTO NAME INDICATOR VALUE INDICATOR_VALUE
)
WHERE SiteCode IN (FROM selected_sites)
