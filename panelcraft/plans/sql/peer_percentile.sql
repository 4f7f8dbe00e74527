-- Share of the year's other peers with a smaller yield.
SELECT state_alpha, state_name, state_fips, year, annual_milk_per_cow_lb,
       percent_rank() OVER (PARTITION BY year ORDER BY annual_milk_per_cow_lb ASC) AS per_cow_percentile
FROM attach_benchmark
