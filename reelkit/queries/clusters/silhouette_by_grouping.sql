-- Mean silhouettes by their pairwise definition, which suits only small tables.
-- uses: dated_titles, build_features, assign_to_centres
WITH members AS (
    SELECT item_id, vector, unnest(['mood', 'main_cat', 'centre']) AS grouping_name,
           unnest([mood, main_cat, CAST(cluster AS VARCHAR)]) AS label
    FROM dated_titles JOIN assign_to_centres USING (item_id)
    JOIN (SELECT item_id, list(feature ORDER BY slot) AS vector FROM build_features GROUP BY ALL) USING (item_id)
), to_groups AS (
    SELECT grouping_name, p.item_id, p.label = q.label AS is_own,
           avg(pow(list_distance(p.vector, q.vector), 2)) AS distance
    FROM members p JOIN members q USING (grouping_name)
    WHERE p.item_id <> q.item_id
    GROUP BY grouping_name, p.item_id, p.label, q.label
), sides AS (
    SELECT grouping_name, item_id, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
    FROM to_groups GROUP BY ALL
)
SELECT grouping_name, CAST(count(DISTINCT label) AS INTEGER) AS n_groups,
       CASE WHEN n_groups > 1 THEN avg(CASE WHEN a <> b THEN (b - a) / greatest(a, b) ELSE 0 END) END AS silhouette
FROM (VALUES ('mood'), ('main_cat'), ('centre')) groupings(grouping_name)
LEFT JOIN members USING (grouping_name)
LEFT JOIN sides USING (grouping_name, item_id)
GROUP BY grouping_name
