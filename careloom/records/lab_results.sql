-- The distinct numeric results in the packed lab text.
SELECT DISTINCT
    person_id,
    test_datetime,
    numbers[list_position(concepts, '5497')] AS cd4,
    numbers[list_position(concepts, '730')] AS cd4_percent,
    numbers[list_position(concepts, '856')] AS viral_load
FROM (
    SELECT
        *,
        regexp_extract_all(obs, '(?s)!!([1-9][0-9]{0,8})=(.*?)!!', 1) AS concepts,
        [
            try_cast(regexp_extract(value, '^[0-9]+') AS INT)
            FOR value IN regexp_extract_all(obs, '(?s)!!([1-9][0-9]{0,8})=(.*?)!!', 2)
        ] AS numbers
    FROM flat_lab_obs
)
WHERE coalesce(cd4, cd4_percent, viral_load) IS NOT NULL
