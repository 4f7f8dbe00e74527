-- The state pull reduced to the nine raw columns.
SELECT year, freq_desc, reference_period_desc, state_name, state_alpha,
       state_fips_code AS state_fips, short_desc, unit_desc, "Value" AS value
FROM landed_state_pull
