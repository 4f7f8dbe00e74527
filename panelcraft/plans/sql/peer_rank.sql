-- Rank within the year, highest yield first, ties sharing a rank.
SELECT state_alpha, state_name, state_fips, year, annual_milk_per_cow_lb,
       CAST(rank() OVER (PARTITION BY year ORDER BY annual_milk_per_cow_lb DESC) AS BIGINT) AS productivity_rank
FROM attach_benchmark
