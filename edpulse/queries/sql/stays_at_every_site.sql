-- uses: every_unit AS build_picks, stay_table
SELECT * FROM stay_table
