-- The counts over each whole text that the quality rules start from.
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
), covered AS (
    SELECT doc_id, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING
    ) AS repeated
    FROM (
        SELECT *, len(ahead) = 8 AND count(*) OVER (PARTITION BY doc_id, ahead) > 1 AS starts_repeat
        FROM windows
    )
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(*) FROM covered WHERE repeated AND covered.doc_id = docs.doc_id) AS n_repeat_words
FROM docs
