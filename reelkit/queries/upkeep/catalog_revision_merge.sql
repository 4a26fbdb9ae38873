-- The scored catalog of every title's current version.
-- uses: text_scores, sentiment_scoring
WITH versions AS (
    SELECT * FROM (SELECT * FROM title_revisions UNION ALL BY NAME SELECT * FROM title_metadata)
    QUALIFY row_number() OVER (
        PARTITION BY item_id
        ORDER BY revised_at DESC NULLS LAST, title_type DESC NULLS LAST, title DESC NULLS LAST,
                 description DESC NULLS LAST, listed_in DESC NULLS LAST, release_year DESC NULLS LAST
    ) = 1
)
SELECT item_id, title AS nf_title, nullif(listed_in, '') AS categories,
       TRY_CAST(regexp_extract(v.release_year, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER)
           AS release_year,
       t.compound, t.mood, make_timestamp(epoch_us(revised_at)) AS revised_at, original.mood AS previous_mood
FROM versions v
JOIN text_scores t ON description IS NOT DISTINCT FROM text
LEFT JOIN sentiment_scoring original USING (item_id)
WHERE lower(title_type) = 'movie' AND title <> ''
