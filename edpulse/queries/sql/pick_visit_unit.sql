-- uses: build_picks
SELECT * EXCLUDE (build) FROM build_picks WHERE build = 'all'
