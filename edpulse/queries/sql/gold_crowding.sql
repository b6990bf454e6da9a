-- uses: hourly_presence, hourly_capacity
SELECT site_uf, date, hour_int, n_patients, coalesce(c.capacity, 0) AS capacity,
       coalesce(n_patients / c.capacity, 0) AS edor
FROM hourly_presence LEFT JOIN hourly_capacity c USING (site_uf, hour_int)
