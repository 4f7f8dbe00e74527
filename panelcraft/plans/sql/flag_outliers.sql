-- Outlier flag from the classical z-score at threshold 2.
SELECT state_alpha, state_name, state_fips, year, annual_milk_per_cow_lb, per_cow_zscore,
       abs(per_cow_zscore) >= 2.0 AS is_productivity_outlier
FROM zscore
