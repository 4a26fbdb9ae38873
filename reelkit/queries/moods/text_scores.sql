-- The sentiment and mood of every distinct description and tag.
-- uses: catalog_from_movies
WITH texts AS (
    SELECT description AS text FROM title_metadata
    UNION SELECT description FROM title_revisions
    UNION SELECT nf_description FROM catalog_from_movies
    UNION SELECT tag FROM ml_tags
    UNION SELECT NULL
), split AS (
    SELECT row_number() OVER (ORDER BY text) AS text_id, text, regexp_matches(text, '\p{Ll}') AS is_mixed_case,
           list_filter(
               list_transform(
                   regexp_split_to_array(text, '[[:space:]\x{85}\p{Z}]'),
                   lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
               ),
               lambda token: token <> ''
           ) AS tokens
    FROM texts
), tokens AS (
    SELECT text_id, is_mixed_case, unnest(tokens) AS written, generate_subscripts(tokens, 1) AS place FROM split
), entries AS (
    SELECT text_id, place,
           CASE WHEN isfinite(valence) THEN CAST(valence AS DECIMAL(24, 5)) END AS valence,
           CASE WHEN is_mixed_case AND NOT regexp_matches(written, '\p{Ll}') THEN 0.733 ELSE 0 END AS capitals,
           CASE modifier_kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END AS degree,
           CASE modifier_kind WHEN 'negator' THEN -0.74 ELSE 1 END AS flip,
           min(place) FILTER (lower(written) = 'but') OVER (PARTITION BY text_id) AS contrast
    FROM tokens LEFT JOIN sentiment_lexicon ON token = lower(written)
), adjusted AS (
    SELECT text_id,
           (valence + sign(valence) * (
               capitals + lag(degree, 1, 0) OVER w + 0.95 * lag(degree, 2, 0) OVER w + 0.9 * lag(degree, 3, 0) OVER w
           )) * lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w
              * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END AS value
    FROM entries
    WINDOW w AS (PARTITION BY text_id ORDER BY place)
), totals AS (
    SELECT text, CAST(total + sign(total) * 0.292 * least(len(string_split(text, '!')) - 1, 4) AS DOUBLE) AS s
    FROM split LEFT JOIN (SELECT text_id, sum(value) AS total FROM adjusted GROUP BY ALL) USING (text_id)
)
SELECT text, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS compound,
       CASE WHEN compound <= -0.35 THEN 'Dark' WHEN compound < 0.15 THEN 'Neutral'
            WHEN compound < 0.45 THEN 'Positive' ELSE 'Inspirational' END AS mood
FROM totals
