-- uses: journal_stays AS current_stays, delay_statistics
SELECT * EXCLUDE (period) FROM delay_statistics WHERE period = 'day'
