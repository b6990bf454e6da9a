-- uses: keyed_registry
-- The registry rows that each build of the stays sees.
SELECT unnest(['all', strftime(filed_at, '%Y-%m')]) AS build, * FROM keyed_registry
