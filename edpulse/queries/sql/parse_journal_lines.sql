-- uses: parse_rows
SELECT * EXCLUDE (libelle) FROM parse_rows
