-- The catalog with the score and mood of each description.
-- uses: catalog_from_metadata, text_scores
SELECT c.*, compound, mood
FROM catalog_from_metadata c JOIN text_scores ON nf_description IS NOT DISTINCT FROM text
