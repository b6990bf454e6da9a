-- uses: keyed_registry
SELECT ipp, ippdate, upper(regexp_replace(ist, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS ist,
       lower(replace(replace(replace(replace(regexp_replace(iep, '[\t-\r\x85\pZ]+', ' ', 'g'),
             '/nl/', '\n'), '@047@', '/'), '@059@', ';'), '@092@', '\')) AS iep,
       pieces[1] AS ipp_ippdate,
       CASE WHEN regexp_full_match(pieces[2], '[0-9]{1,18}') THEN pieces[2]::BIGINT END AS visit_idx
FROM (SELECT *, string_split(ippdate, '-') AS pieces FROM keyed_registry)
