-- The ten movies whose fans overlap most with each movie's.
-- uses: latest_ratings
WITH likes AS (
    SELECT source, user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS fans
    FROM latest_ratings
    WHERE rating >= 4
)
SELECT a.movie_id,
       CAST(row_number() OVER (
           PARTITION BY a.movie_id ORDER BY count(*) * count(*) / b.fans DESC, count(*) DESC, b.movie_id
       ) AS INTEGER) AS neighbour_rank,
       b.movie_id AS neighbour_id, count(*) AS n_common, count(*) / sqrt(a.fans * b.fans) AS similarity
FROM likes a JOIN likes b USING (source, user_id)
WHERE a.movie_id <> b.movie_id
GROUP BY a.movie_id, a.fans, b.movie_id, b.fans
HAVING count(*) >= 2
QUALIFY neighbour_rank <= 10
