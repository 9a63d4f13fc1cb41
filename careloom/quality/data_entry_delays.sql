-- The live forms per site and month of entry, by their delay.
-- uses: mapped_locations
SELECT
    SiteCode,
    last_day(entered) AS entry_month,
    count(*) AS forms,
    count(*) FILTER (entered < visited) AS before_the_visit,
    count(*) FILTER (entered = visited) AS same_day,
    count(*) FILTER (entered > visited AND entered <= visited + 7) AS within_a_week,
    count(*) FILTER (entered > visited + 7 AND entered <= visited + 28) AS within_four_weeks,
    count(*) FILTER (entered > visited + 28) AS later
FROM (SELECT *, date_created::DATE AS entered, encounter_datetime::DATE AS visited FROM encounter)
JOIN mapped_locations USING (location_id)
WHERE voided = 0
GROUP BY ALL
