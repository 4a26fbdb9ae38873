-- The main category of every distinct category list.
-- uses: catalog_from_metadata, catalog_from_movies
SELECT categories AS category_list,
       CASE WHEN regexp_matches(head, 'drama') THEN 'Drama'
            WHEN regexp_matches(head, 'comedy') THEN 'Comedy'
            WHEN regexp_matches(head, 'romance') THEN 'Romance'
            WHEN regexp_matches(head, 'action') THEN 'Action'
            WHEN regexp_matches(head, 'thriller|crime') THEN 'Thriller'
            WHEN regexp_matches(head, 'document') THEN 'Documentary'
            WHEN regexp_matches(head, 'animation|anime') THEN 'Animation'
            WHEN regexp_matches(head, 'family|children') THEN 'Family'
            WHEN regexp_matches(head, 'horror') THEN 'Horror'
            WHEN regexp_matches(head, 'scifi|sci-fi|science|fantasy') THEN 'SciFiFantasy'
            ELSE 'General' END AS main_cat
FROM (
    SELECT categories, split_part(lower(categories), ',', 1) AS head
    FROM (SELECT categories FROM catalog_from_metadata UNION SELECT categories FROM catalog_from_movies)
)
