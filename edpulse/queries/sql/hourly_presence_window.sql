-- uses: window_stays AS current_stays, window_end AS export_time, hourly_presence
SELECT * FROM hourly_presence
