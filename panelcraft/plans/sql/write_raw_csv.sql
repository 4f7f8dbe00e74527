-- Extracted production rows in the nine raw columns.
SELECT year, freq_desc, reference_period_desc, state_name, state_alpha,
       state_fips_code AS state_fips, short_desc, unit_desc, "Value" AS value
FROM extract_series WHERE spec_id = 101
ORDER BY year, state_alpha, reference_period_desc
