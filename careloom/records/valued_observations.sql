-- Live observations with their value as text. Numbers that DuckDB prints with an exponent are not
-- covered.
SELECT
    *,
    coalesce(
        value_coded::TEXT,
        regexp_replace(value_numeric::TEXT, '\.0$', ''),
        strftime(value_datetime, '%Y-%m-%d'),
        value_text,
        value_drug::TEXT,
        value_modifier
    ) AS value
FROM obs
WHERE voided = 0
