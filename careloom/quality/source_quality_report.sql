-- Every summary row against every check.
-- uses: mapped_locations
WITH judged AS (
    SELECT
        h.encounter_id,
        h.person_id,
        count(*) OVER (PARTITION BY h.encounter_id) > 1 AS repeated_row,
        m.location_id IS NULL AS unmapped_location,
        home.location_id IS NULL AS no_home_location,
        p.voided IS DISTINCT FROM 0 AS no_live_person,
        coalesce(h.enrollment_date::DATE = '1900-01-01', true) AS unknown_enrolment,
        h.enrollment_date >= '1900-01-02' AND h.enrollment_date < p.birthdate
            AS enrolled_before_birth,
        h.is_clinical_encounter = 1 AND h.encounter_datetime::DATE > h.death_date::DATE
            AS visit_after_death,
        year(h.encounter_datetime) < 1997 OR h.encounter_datetime::DATE > h.date_created::DATE
            AS implausible_visit_date,
        h.is_clinical_encounter = 1 AND marked > 1 AS several_current_rows,
        h.is_clinical_encounter = 1 AND marked = 0 AS no_current_row
    FROM (
        SELECT
            *,
            count(DISTINCT encounter_id)
                FILTER (is_clinical_encounter = 1 AND next_clinical_datetime_hiv IS NULL)
                OVER (PARTITION BY person_id) AS marked
        FROM hiv_summary
    ) h
    LEFT JOIN mapped_locations m ON m.location_id = h.location_id
    LEFT JOIN site_location home ON home.location_id = h.last_non_transit_location_id
    LEFT JOIN person p ON p.person_id = h.person_id
)
SELECT
    check_name,
    count(DISTINCT encounter_id) FILTER (fails) AS encounters,
    count(DISTINCT person_id) FILTER (fails) AS patients
-- The blank row makes every check appear even if the summary is empty.
FROM (FROM judged UNION ALL BY NAME SELECT NULL AS encounter_id)
UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (encounter_id, person_id))))
GROUP BY check_name
