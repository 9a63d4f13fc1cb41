-- The sites of upload batch 4.
SELECT mfl_code FROM site_location WHERE export_batch = 4
