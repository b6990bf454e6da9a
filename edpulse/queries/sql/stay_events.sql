-- uses: build_events
SELECT * EXCLUDE (build) FROM build_events WHERE build = 'all'
