-- uses: dim_boxes
WITH ranges AS (
    SELECT site_uf, box,
           [CASE WHEN regexp_full_match(hour, '[0-9]{1,2}') THEN hour::INT END
            FOR hour IN [split_part(dt_start, ':', 1), split_part(dt_end, ':', 1)]] AS hours
    FROM dim_boxes
    WHERE category IN ('BOX_CS', 'SAUV')
), open_boxes AS (
    SELECT DISTINCT site_uf, box,
           unnest(CASE WHEN hours[1] <= hours[2] THEN generate_series(hours[1], hours[2])
                       ELSE [NULL] END)::INT AS hour_int
    FROM ranges
)
SELECT site_uf, hour_int, count(*) AS capacity FROM open_boxes GROUP BY ALL
