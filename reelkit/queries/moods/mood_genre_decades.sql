-- Moods per genre and decade.
-- uses: dated_titles
SELECT main_cat, release_year // 10 * 10 AS release_decade, mood, count(*) AS n_titles, avg(compound) AS avg_compound,
       count(*) / sum(count(*)) OVER (PARTITION BY main_cat, release_decade) AS mood_share
FROM dated_titles
WHERE release_year > 0
GROUP BY main_cat, release_decade, mood
