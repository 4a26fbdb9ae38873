-- The first ten unrated titles of each user's favourite playlist.
-- uses: user_mood_profiles, mood_playlists, catalog_links, latest_ratings
SELECT source, user_id,
       CAST(row_number() OVER (PARTITION BY source, user_id ORDER BY rank_in_mood) AS INTEGER) AS list_rank,
       mood, item_id
FROM user_mood_profiles
JOIN mood_playlists ON mood = favourite_mood
ANTI JOIN (FROM latest_ratings JOIN catalog_links USING (movie_id)) USING (source, user_id, item_id)
QUALIFY list_rank <= 10
