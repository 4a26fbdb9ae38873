-- The 20 lexicon words in the most descriptions of each mood.
-- uses: sentiment_scoring
SELECT mood, CAST(row_number() OVER by_reach AS INTEGER) AS word_rank,
       token, valence, count(DISTINCT item_id) AS n_titles, count(*) AS n_uses
FROM (
    SELECT item_id, mood, unnest(regexp_split_to_array(nf_description, '[[:space:]\x{85}\p{Z}]')) AS piece
    FROM sentiment_scoring
)
JOIN sentiment_lexicon ON token = lower(regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'))
WHERE valence IS NOT NULL AND token <> ''
GROUP BY mood, token, valence
WINDOW by_reach AS (PARTITION BY mood ORDER BY count(DISTINCT item_id) DESC, token)
QUALIFY word_rank <= 20
