-- Staged yearly herd counts.
SELECT year, state_alpha, state_name, state_fips,
       state_alpha = 'US' AS is_us_total, state_alpha = 'OT' AS is_other_states,
       CASE WHEN regexp_full_match(trim(replace(value, ',', '')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        THEN CAST(trim(replace(value, ',', '')) AS DOUBLE) END AS licensed_herds,
       short_desc, unit_desc
FROM raw_licensed_herds
WHERE reference_period_desc = 'YEAR'
