-- Every regimen text with its drug names and use.
-- uses: concept_labels
SELECT
    regimen,
    string_agg(coalesce(label, piece), '+' ORDER BY place) AS regimen_name,
    (SELECT count(DISTINCT encounter_id) FROM hiv_summary WHERE cur_arv_meds = regimen)
        AS encounters
FROM (
    SELECT
        regimen,
        trim(unnest(string_split(regimen, '##')), ' ') AS piece,
        generate_subscripts(string_split(regimen, '##'), 1) AS place
    FROM (
        SELECT cur_arv_meds AS regimen FROM hiv_summary
        UNION
        SELECT arv_first_regimen FROM hiv_summary
    )
)
LEFT JOIN concept_labels ON code = piece
GROUP BY regimen
