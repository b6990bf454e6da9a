-- uses: build_units
-- Every unit of a visit, standing in for the one that would be picked.
SELECT *, 'SAU' AS strategy FROM build_units
