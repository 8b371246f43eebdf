-- The words of every stored headline in order, with what the lexicon says of each.
SELECT id, ticker, place, word, lower(word) AS token, kind, valence
FROM (
    SELECT id, ticker, place, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS word
    FROM (
        SELECT id, ticker, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT *, string_split_regex(headline, '[[:space:]]') AS pieces FROM news_sentiment)
    )
) LEFT JOIN lexicon ON lexicon.token = lower(word)
WHERE word <> ''
