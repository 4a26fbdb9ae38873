-- The bins of both charts of each request, with scores in units of 0.0001.
-- uses: explorer_top_titles
WITH plotted AS (
    SELECT 'sentiment' AS chart, request_id, CAST(round(compound * 10000) AS BIGINT) AS value FROM explorer_top_titles
    UNION ALL SELECT 'year', request_id, release_year FROM explorer_top_titles WHERE release_year > 0
), widths AS (
    SELECT CAST(factor * pow(10, power) AS BIGINT) AS width FROM unnest([1, 2, 5]) f(factor), range(12) p(power)
), steps AS (
    SELECT chart, request_id, min(width) AS step
    FROM (SELECT chart, request_id, max(value) - min(value) AS span FROM plotted GROUP BY ALL)
    JOIN widths ON width * 20 >= span
    GROUP BY ALL
)
SELECT chart, request_id, step, CAST(floor(value / step) AS BIGINT) * step AS edge, count(*) AS n_titles
FROM plotted JOIN steps USING (chart, request_id)
GROUP BY ALL
