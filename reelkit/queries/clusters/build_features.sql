-- Every title's z-score in every slot.
-- uses: raw_features, feature_model_stats
SELECT item_id, slot, slot_name, coalesce((value - slot_mean) / nullif(slot_stddev, 0), 0) AS feature
FROM raw_features JOIN feature_model_stats USING (slot, slot_name)
