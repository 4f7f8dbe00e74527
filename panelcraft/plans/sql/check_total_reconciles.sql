-- Months whose state production leaves 90-100% of the national figure.
SELECT month_date, states_production_lb, us_production_lb, coverage_ratio
FROM state_coverage_by_month WHERE NOT in_band
