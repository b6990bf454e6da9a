-- uses: delay_statistics
SELECT * FROM delay_statistics WHERE period <> 'hour'
