-- uses: build_matches
SELECT * EXCLUDE (build) FROM build_matches WHERE build = 'all'
