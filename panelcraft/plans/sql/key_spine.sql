-- Distinct state-month keys and descriptors of the three staged monthly series.
SELECT DISTINCT state_alpha, state_name, state_fips, month_date, month_num, year, is_us_total
FROM (
    SELECT state_alpha, state_name, state_fips, month_date, month_num, year, is_us_total FROM stage_production
    UNION ALL
    SELECT state_alpha, state_name, state_fips, month_date, month_num, year, is_us_total FROM stage_yield
    UNION ALL
    SELECT state_alpha, state_name, state_fips, month_date, month_num, year, is_us_total FROM stage_inventory
) AS u
