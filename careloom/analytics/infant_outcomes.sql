-- Infants' test results by the mother's last viral load in the year before the birth.
-- uses: current_infants, lab_results
SELECT
    SiteCode,
    CASE
        WHEN mother_person_id IS NULL THEN 'no_mother'
        WHEN copies >= 1000 THEN 'high'
        WHEN copies < 1000 THEN 'suppressed'
        ELSE 'unknown'
    END AS maternal_load,
    count(*) AS infants,
    count(*) FILTER (list_has_any(results, [703, 664])) AS tested,
    count(*) FILTER (list_contains(results, 703)) AS positive,
    ((2000000 * positive + tested) // nullif(2 * tested, 0) * 0.0001)::DECIMAL(10, 4)
        AS positive_percent
FROM (
    SELECT
        SiteCode,
        mother_person_id,
        [hiv_dna_pcr_1, hiv_dna_pcr_2, hiv_dna_pcr_3, hiv_dna_pcr_4] AS results,
        (
            SELECT arg_max(r.viral_load, (r.test_datetime, r.viral_load))
            FROM lab_results r
            WHERE r.person_id = mother_person_id
                AND r.test_datetime::DATE BETWEEN birthdate - 365 AND birthdate
        ) AS copies
    FROM current_infants
    LEFT JOIN person USING (person_id)
)
GROUP BY SiteCode, maternal_load
