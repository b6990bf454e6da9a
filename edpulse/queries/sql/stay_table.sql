-- uses: journal_stays
SELECT *, lower(mode_sortie_raw) AS mode_sortie,
       CASE WHEN contains(mode_sortie, 'hos') THEN true
            WHEN regexp_matches(mode_sortie, 'dom|sans|transf') THEN false END AS is_hospit
FROM journal_stays
