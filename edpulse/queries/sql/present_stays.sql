-- uses: measured_stays, export_time
-- The stays that are present at some instant, from their entry up to but not including `gone`.
SELECT *, least(coalesce(dt_dhsortiesau, as_of), dt_daterdv + INTERVAL 72 HOURS) AS gone
FROM (SELECT *, (SELECT as_of FROM export_time) AS as_of FROM measured_stays)
WHERE gone > dt_daterdv
