-- Each document without the bytes of 50-byte strings that an earlier document has.
WITH docs AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes
    FROM documents
), bytes AS (
    SELECT doc_id, unnest(bytes) AS byte, unnest(range(len(bytes))) AS place FROM docs
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS ahead
    FROM bytes
), repeats AS (
    SELECT doc_id, byte, place,
        strlen(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS starts_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING
    ) AS removed
    FROM repeats
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place)
        AS starts_span
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (starts_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM (SELECT doc_id FROM docs) LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
