-- uses: bronze_journal_monthly
-- The lines with their code split into state word, family and act number.
WITH stated AS (
    SELECT *, regexp_matches(action_code, '[A-Z]+ ACTES') AS has_state,
           CASE WHEN has_state THEN substr(action_code, strpos(action_code, ' ') + 1) ELSE action_code END AS code,
           regexp_matches(code, '_[a-zA-Z]?[0-9]{3,4}') AS has_number
    FROM bronze_journal_monthly
)
SELECT * EXCLUDE (action_code, has_state, code, has_number), action_code AS raw_code,
       CASE WHEN has_state THEN split_part(action_code, ' ', 1) END AS etacte,
       CASE WHEN has_number THEN split_part(code, '_', 1) ELSE code END AS action_code,
       CASE WHEN has_number THEN substr(code, strpos(code, '_') + 1) END AS action_code_part
FROM stated
