-- Every raw row beside its parsed fields.
WITH decoded AS (
    SELECT norec, libelle,
           replace(replace(replace(replace(regexp_replace(libelle, '[\t-\r\x85\pZ]+', ' ', 'g'),
                   '/nl/', '\n'), '@047@', '/'), '@059@', ';'), '@092@', '\') AS line
    FROM journal
), headed AS (
    SELECT *, string_split(split_part(line, ' ', 1), '@') AS header,
           CASE WHEN contains(line, ' ') THEN substr(line, strpos(line, ' ') + 1) END AS body
    FROM decoded
), acted AS (
    SELECT *, split_part(body, ' ', 1) AS verb,
           CASE WHEN contains(body, ' ') THEN substr(body, strpos(body, ' ') + 1) END AS rest
    FROM headed
), keyed AS (
    SELECT *, CASE WHEN regexp_matches(rest, '^[0-9]') AND verb <> 'LOGIN' THEN split_part(rest, ' ', 1) END AS ippdate,
           CASE WHEN body IS NULL THEN NULL
                WHEN contains(verb, 'INFOS_CACHE') THEN right(verb, 11) ELSE verb END AS action
    FROM acted
), texted AS (
    SELECT *, CASE WHEN contains(verb, 'INFOS_CACHE') THEN left(body, length(body) - 11)
                   WHEN ippdate IS NULL THEN rest
                   WHEN contains(rest, ' ') THEN substr(rest, strpos(rest, ' ') + 1) END AS text
    FROM keyed
), detailed AS (
    SELECT *, string_split(text, '::')[1] AS detail,
           CASE WHEN contains(text, '::') THEN ltrim(substr(text, strpos(text, '::')), ':') ELSE '' END AS etat
    FROM texted
), marked AS (
    SELECT *, CASE WHEN action IN ('LOGIN', 'MediQual', 'INFOS_CACHE', 'ENR_CONSIGNE') THEN NULL
                   WHEN contains(detail, ':') THEN ':'
                   WHEN regexp_matches(detail, '_[A-Z]?[0-9]{3,4}') THEN '_' END AS mark
    FROM detailed
)
SELECT libelle, norec,
       CASE WHEN regexp_matches(header[1], '^[0-9]{12}') AND header[1] NOT LIKE '0000%'
            THEN try_strptime(left(header[1], 12), '%Y%m%d%H%M') END AS dt,
       CASE WHEN line IS NOT NULL THEN substr(header[1], 13) END AS user_id,
       header[2] AS post_id, action, ippdate,
       string_split(ippdate, '-')[1] AS ipp, string_split(ippdate, '-')[2] AS visit_id, detail,
       left(detail, strpos(detail, mark) - 1) AS action_code,
       CASE WHEN mark IS NULL THEN detail ELSE substr(detail, strpos(detail, mark) + 1) END AS action_detail,
       etat
FROM marked
