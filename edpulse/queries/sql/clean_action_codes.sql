-- uses: act_lines
SELECT norec, ippdate, raw_code, etacte, action_code, action_code_part FROM act_lines
