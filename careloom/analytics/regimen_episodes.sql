-- Runs of one drug set: within a run, the rank among all visits and among like visits keep step.
-- uses: summary_encounters, regimen_names
WITH dispensed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY person_id ORDER BY encounter_datetime, encounter_id) AS n,
        n - row_number()
            OVER (PARTITION BY person_id, drugs ORDER BY encounter_datetime, encounter_id) AS run
    FROM (
        SELECT
            *,
            list_sort(list_distinct(
                [nullif(trim(piece, ' '), '') FOR piece IN string_split(cur_arv_meds, '##')]
            )) AS drugs
        FROM summary_encounters
    )
    WHERE len(drugs) > 0
),
runs AS (
    SELECT
        person_id,
        min(n) AS began,
        arg_min(cur_arv_meds, n) AS regimen,
        min(encounter_datetime) AS started_at,
        max(encounter_datetime) AS last_seen_at,
        count(*) AS visits,
        arg_min(cur_arv_line, n) AS line
    FROM dispensed
    GROUP BY person_id, drugs, run
)
SELECT
    person_id,
    (row_number() OVER course)::INT AS episode,
    regimen_name,
    started_at,
    last_seen_at,
    lead(started_at) OVER course AS ended_at,
    visits AS encounters,
    line,
    if(episode = 1, 'start', if(line <> lag(line) OVER course, 'line_switch', 'substitution'))
        AS change
FROM runs
JOIN regimen_names USING (regimen)
WINDOW course AS (PARTITION BY person_id ORDER BY began)
