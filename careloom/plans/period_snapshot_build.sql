-- Which of the seven snapshots each person is in.
-- uses: art_cohort_snapshot, current_care_snapshot, initial_snapshot, second_visit
-- uses: last_outreach, ltfu_details, social_demographics
SELECT
    person_id,
    a.person_id IS NOT NULL AS in_art_cohort_snapshot,
    c.person_id IS NOT NULL AS in_current_care_snapshot,
    i.person_id IS NOT NULL AS in_initial_snapshot,
    v.person_id IS NOT NULL AS in_second_visit,
    o.person_id IS NOT NULL AS in_last_outreach,
    l.person_id IS NOT NULL AS in_ltfu_details,
    s.person_id IS NOT NULL AS in_social_demographics
FROM art_cohort_snapshot a
FULL JOIN current_care_snapshot c USING (person_id)
FULL JOIN initial_snapshot i USING (person_id)
FULL JOIN second_visit v USING (person_id)
FULL JOIN last_outreach o USING (person_id)
FULL JOIN ltfu_details l USING (person_id)
FULL JOIN social_demographics s USING (person_id)
