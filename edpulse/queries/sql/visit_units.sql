-- uses: build_units
SELECT * EXCLUDE (build) FROM build_units WHERE build = 'all'
