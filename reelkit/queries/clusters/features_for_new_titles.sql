-- The ML movies encoded with the metadata catalog's model.
-- uses: encoded_new_titles, feature_model_stats
SELECT item_id, nf_title, main_cat, main_cat NOT IN (SELECT slot_name FROM feature_model_stats) AS is_unseen,
       slot, feature
FROM encoded_new_titles
