-- Each document without the words of 20-word windows that also start earlier.
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS ahead
    FROM words
), repeats AS (
    SELECT doc_id, word, place,
        len(ahead) = 20 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1
            AS starts_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING
    ) AS removed
    FROM repeats
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place)
        AS starts_span
    FROM covered
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    CAST(count(*) FILTER (starts_span) AS INTEGER) AS n_spans
FROM docs LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
