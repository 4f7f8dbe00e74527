-- Panel rows per state-year and whether there are exactly twelve.
SELECT state_alpha, state_name, state_fips, year, is_us_total,
       count(*) AS months_reported, count(*) = 12 AS is_complete_year
FROM align_monthly
GROUP BY state_alpha, state_name, state_fips, year, is_us_total
