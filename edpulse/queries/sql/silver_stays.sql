-- uses: monthly_stays AS current_stays, measured_stays
SELECT * FROM measured_stays
