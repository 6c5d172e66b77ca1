WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(
        regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )
    ) AS split (piece)
),
counts AS MATERIALIZED (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[start + 1:start + 5] FOR start IN range(len(words))]) AS ahead
        FROM pieces
    ), range(1, 6) AS sizes (size)
    WHERE size <= len(ahead)
    GROUP BY ALL
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
candidates AS (SELECT * FROM counts WHERE len(words) >= 2 AND f >= 100),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut
    FROM candidates AS phrase
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates AS longer
        WHERE longer.lang = phrase.lang
            AND longer.f >= phrase.f
            AND len(longer.words) > len(phrase.words)
            AND contains(
                ' ' || array_to_string(longer.words, ' ') || ' ',
                ' ' || array_to_string(phrase.words, ' ') || ' '
            )
    )
),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase,
        cuts.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * cuts.f * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
