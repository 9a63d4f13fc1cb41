WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           count(DISTINCT coalesce(text, '')) OVER (PARTITION BY source) AS host_docs
    FROM documents
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered
          FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g'),
                          '\pN+', '0', 'g') AS normal
    FROM (SELECT doc_id, source, host_docs, md5(text) AS version,
                 unnest(string_split(text, chr(10))) AS line FROM texts)
), by_line AS (
    SELECT doc_id,
           count(*) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS n_dup_lines,
           count(*) FILTER (frequent) AS n_removed_lines,
           coalesce(sum(n_words) FILTER (frequent), 0)::BIGINT AS n_removed_words
    FROM (SELECT *, normal <> '' AND count(DISTINCT version) OVER (PARTITION BY source, normal)
                                     > greatest(5, 0.002 * host_docs) AS frequent FROM lines)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, n_removed_lines, n_removed_words
    FROM texts JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_removed_words <= n_words AS kept, n_removed_lines, n_removed_words
FROM measured
