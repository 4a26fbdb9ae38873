-- Mean and sample deviation of every slot.
-- uses: raw_features
SELECT slot, slot_name, count(*) FILTER (slot < 3 OR value = 1) AS n_titles, avg(value) AS slot_mean,
       CASE WHEN min(value) < max(value) THEN stddev_samp(value) ELSE 0 END AS slot_stddev
FROM raw_features
GROUP BY slot, slot_name
