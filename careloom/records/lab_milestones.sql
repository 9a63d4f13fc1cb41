-- Every result is a candidate for every milestone; the best-placed one is kept.
-- uses: lab_results, treatment_anchors
SELECT person_id, test, milestone, anchor_date, result, test_datetime, days_from_anchor
FROM (
    SELECT
        *,
        (test_datetime::DATE - anchor_date)::INT AS days_from_anchor,
        row_number() OVER (PARTITION BY person_id, test ORDER BY test_datetime, result) AS place
    FROM (UNPIVOT lab_results ON cd4, cd4_percent, viral_load INTO NAME test VALUE result)
    JOIN treatment_anchors USING (person_id)
)
JOIN (
    VALUES ('before', -1, NULL), ('on', 0, NULL), ('after', 1, NULL),
        ('month_6', NULL, 6), ('month_12', NULL, 12)
) AS milestones (milestone, side, months_later)
    ON side IS NULL OR side = sign(days_from_anchor)
QUALIFY row_number() OVER (
    PARTITION BY person_id, test, milestone
    ORDER BY
        abs(test_datetime::DATE - (anchor_date + to_months(months_later))::DATE),
        if(milestone = 'before', -place, place)
) = 1
