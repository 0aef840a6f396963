-- The benchmark items of which each document holds 80% of the five-word shingles.
-- A shorter item is one shingle of its own length. Each kana or Han character is a word.
-- A shorter item that over ten documents have is listed, but contaminates none of them.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(regexp_replace(
        lower(text),
        '[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]',
        ' \0 ', 'g'
    ), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0
), sets AS (
    SELECT is_item, id, width, list_distinct([
        concat_ws(' ', words[i], if(width > 1, words[i + 1], NULL),
            if(width > 2, words[i + 2], NULL), if(width > 3, words[i + 3], NULL),
            if(width > 4, words[i + 4], NULL))
        FOR i IN generate_series(1, len(words) - width + 1)
    ]) AS shingles
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 5)
), tokens AS (
    SELECT is_item, id, width, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), found AS (
    SELECT doc.id AS doc_id, item.id AS item_id, count(*) / item.size AS containment,
        item.width = 5 OR count(*) OVER (PARTITION BY item.id) <= 10 AS is_leak
    FROM tokens AS doc JOIN tokens AS item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id, item.id, item.size, item.width
    HAVING 5 * count(*) >= 4 * item.size
)
SELECT doc_id, coalesce(bool_or(is_leak), false) AS contaminated,
    coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
