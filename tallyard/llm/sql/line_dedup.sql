-- Each document without the lines whose words have a Jaccard similarity of 0.8 with an earlier line.
WITH lines AS (
    SELECT doc_id, text IS NULL AS is_null, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, place) AS number,
        list_distinct(regexp_extract_all(
            translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        )) AS words
    FROM lines
), tokens AS (
    SELECT number, len(words) AS size, unnest(words) AS word FROM numbered
), repeats AS (
    SELECT later.number
    FROM tokens AS later JOIN tokens AS earlier USING (word)
    WHERE earlier.number < later.number
        AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.number, earlier.number, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), judged AS (
    SELECT *, number IN (SELECT number FROM repeats) AS removed FROM numbered
)
SELECT doc_id,
    if(bool_or(is_null), NULL,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '')) AS text,
    CAST(count(*) FILTER (len(words) > 0) AS INTEGER) AS n_lines,
    CAST(count(*) FILTER (removed) AS INTEGER) AS n_removed
FROM judged
GROUP BY doc_id
