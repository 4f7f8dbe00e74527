-- Sorted non-national state codes of the trends mart.
SELECT DISTINCT state_alpha FROM build_trends_mart WHERE is_us_total = false ORDER BY state_alpha
