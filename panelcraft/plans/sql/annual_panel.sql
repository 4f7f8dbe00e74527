-- Annual rollup and completeness in one relation.
SELECT state_alpha, state_name, state_fips, year, is_us_total,
       sum(milk_production_lb) AS annual_production_lb,
       sum(milk_per_cow_lb) AS annual_milk_per_cow_lb,
       avg(milk_cow_head) AS avg_milk_cow_head,
       count(*) AS months_reported, count(*) = 12 AS is_complete_year
FROM align_monthly
GROUP BY state_alpha, state_name, state_fips, year, is_us_total
