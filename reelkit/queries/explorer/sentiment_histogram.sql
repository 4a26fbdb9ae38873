-- The sentiment chart of each request.
-- uses: histogram_bins
SELECT request_id, edge / 10000 AS bin_lo, (edge + step) / 10000 AS bin_hi, n_titles
FROM histogram_bins
WHERE chart = 'sentiment'
