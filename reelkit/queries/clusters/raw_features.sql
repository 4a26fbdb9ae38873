-- Every title's unscaled value in every slot.
-- uses: dated_titles
WITH slots AS (
    SELECT * FROM (VALUES (0, 'compound'), (1, 'year_sin'), (2, 'year_cos')) numeric_slots(slot, slot_name)
    UNION ALL
    SELECT CAST(2 + row_number() OVER (ORDER BY count(*) DESC, main_cat) AS INTEGER), main_cat
    FROM dated_titles GROUP BY main_cat
)
SELECT item_id, slot, slot_name,
       CASE slot WHEN 0 THEN compound WHEN 1 THEN sin((release_year - 2e3) / 10)
            WHEN 2 THEN cos((release_year - 2e3) / 10) ELSE CAST(main_cat = slot_name AS DOUBLE) END AS value
FROM dated_titles, slots
