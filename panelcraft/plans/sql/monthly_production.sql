-- One production figure per state and month, the largest where rows repeat or names vary.
SELECT state_alpha, year, month_num, month_date, is_us_total, is_other_states,
       min(state_name) AS state_name, min(state_fips) AS state_fips, max(milk_production_lb) AS milk_production_lb
FROM stage_production WHERE milk_production_lb IS NOT NULL
GROUP BY state_alpha, year, month_num, month_date, is_us_total, is_other_states
