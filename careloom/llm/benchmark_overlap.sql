WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, size, array_to_string(words[place : place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS place
          FROM (SELECT *, least(len(words), 13) AS size
                FROM texts WHERE is_item AND len(words) > 0))
), document_words AS (
    SELECT id AS doc_id, unnest(words) AS word, unnest(generate_series(1, len(words))) AS place
    FROM texts WHERE NOT is_item
), document_windows AS (
    SELECT doc_id, place, size, array_to_string(ahead[1 : size], ' ') AS phrase
    FROM (SELECT doc_id, place,
                 list(word) OVER (PARTITION BY doc_id ORDER BY place
                                  ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
          FROM document_words)
    JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
          FROM document_windows JOIN item_windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
