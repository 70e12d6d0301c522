-- The result of `queries.benchmark_overlap` in DuckDB's SQL, by joining on the windows themselves.
WITH worded AS (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND words <> []),
runs AS (
    SELECT is_item, id, row_no, len(words) AS n_words, size,
           unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ')
                   FOR i IN range(len(words) - size + 1)]) AS run
    FROM worded, sizes),
occurrences AS (
    SELECT doc.id AS doc_id, doc.start, size, coalesce(item.id::VARCHAR, '') AS item_id,
           item.row_no, doc.start - item.start AS diagonal
    FROM runs AS doc JOIN runs AS item USING (size, run)
    WHERE NOT doc.is_item AND item.is_item AND size = least(item.n_words, 10)),
passages AS (
    SELECT doc_id, item_id, count(*) + size - 1 AS length
    FROM (SELECT *, start - row_number() OVER (PARTITION BY doc_id, row_no, diagonal ORDER BY start)
                    AS chain
          FROM occurrences)
    GROUP BY doc_id, item_id, row_no, size, diagonal, chain),
leaks AS (
    SELECT doc_id, list_sort(list(DISTINCT item_id)) AS item_ids, max(length) AS longest_match
    FROM passages GROUP BY doc_id),
hits AS (SELECT DISTINCT doc_id, unnest(range(start, start + size)) AS word FROM occurrences),
stretches AS (
    SELECT doc_id, {'start': min(word), 'end': max(word) + 1} AS span, count(*) AS n_hit
    FROM (SELECT *, word - row_number() OVER (PARTITION BY doc_id ORDER BY word) AS chain FROM hits)
    GROUP BY doc_id, chain),
covered AS (
    SELECT doc_id, sum(n_hit)::BIGINT AS n_hit, list_sort(list(span)) AS spans
    FROM stretches GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       item_ids IS NOT NULL AS contaminated,
       coalesce(longest_match, 0) AS longest_match, coalesce(spans, []) AS spans
FROM worded
LEFT JOIN leaks ON leaks.doc_id = id
LEFT JOIN covered ON covered.doc_id = id
WHERE NOT is_item
