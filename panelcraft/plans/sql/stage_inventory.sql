-- Staged monthly series: parsed measure, month number and date, rollup flags.
SELECT year, month_num, make_date(year, month_num, 1) AS month_date,
       state_alpha, state_name, state_fips,
       state_alpha = 'US' AS is_us_total, state_alpha = 'OT' AS is_other_states,
       CASE WHEN regexp_full_match(trim(replace(value, ',', '')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        THEN CAST(trim(replace(value, ',', '')) AS DOUBLE) END AS milk_cow_head,
       short_desc, unit_desc
FROM (SELECT *, CAST(CASE reference_period_desc
        WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4
        WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8
        WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END AS INTEGER) AS month_num FROM raw_cow_inventory) AS r
WHERE month_num IS NOT NULL
