-- uses: build_stays
-- What each month's build records about its stays.
SELECT build AS journal_partition, * EXCLUDE (build) FROM build_stays WHERE build <> 'all'
