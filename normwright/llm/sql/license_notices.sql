WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS next, unnest(words[3:]) AS third,
        generate_subscripts(words, 1) - 1 AS place
    FROM split
), mentions AS (
    SELECT doc_id, place, if(word = 'general', 'gpl', word) AS label FROM places
    WHERE word IN ('mit', 'apache') AND next = 'license' OR word = 'general' AND next = 'public' AND third = 'license'
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id)
GROUP BY ALL
