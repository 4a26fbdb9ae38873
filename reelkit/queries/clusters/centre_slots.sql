-- Every supplied centre's value in every slot.
-- uses: feature_model_stats
SELECT centre_id, slot, CASE WHEN isfinite(coordinates[slot + 1]) THEN coordinates[slot + 1] ELSE 0 END AS coordinate
FROM start_centres, feature_model_stats
