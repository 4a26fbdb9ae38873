-- The release year chart of each request.
-- uses: histogram_bins
SELECT request_id, edge AS bin_lo, edge + step AS bin_hi, n_titles FROM histogram_bins WHERE chart = 'year'
