-- uses: delay_statistics
SELECT * EXCLUDE (period) FROM delay_statistics WHERE period = 'hour'
