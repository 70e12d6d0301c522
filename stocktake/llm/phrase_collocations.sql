-- The result of `queries.phrase_collocations` in DuckDB's SQL, by counting every n-gram.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
counts AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM worded, range(1, 6) AS sizes(size), unnest(range(1, len(words) - size + 2)) AS starts(start)
    GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a
    FROM counts WHERE len(words) > 1 AND f >= 100),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates AS longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.a >= own.a
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
scored AS (
    SELECT cuts.lang, phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    JOIN totals ON totals.lang = cuts.lang
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
