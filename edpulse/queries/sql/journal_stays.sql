-- uses: build_stays
-- What the whole journal records about each stay.
SELECT * EXCLUDE (build) FROM build_stays WHERE build = 'all'
