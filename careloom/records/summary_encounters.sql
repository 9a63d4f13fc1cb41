-- The patient summary without its repeated rows.
SELECT DISTINCT * FROM hiv_summary
