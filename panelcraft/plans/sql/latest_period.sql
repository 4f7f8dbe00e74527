-- Consolidation rows of the latest year with any herd figure.
SELECT * FROM build_consolidation_mart
WHERE year = (SELECT max(year) FROM build_consolidation_mart WHERE licensed_herds IS NOT NULL)
