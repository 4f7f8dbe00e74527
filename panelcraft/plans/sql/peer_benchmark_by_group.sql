-- Benchmark of annual yield per year and region; peers without a region are a group of their own.
WITH placed AS (
  SELECT e.year, r.region_name, e.annual_milk_per_cow_lb AS lb
  FROM eligible_peers AS e
  LEFT JOIN (SELECT state_alpha, min(region_name) AS region_name FROM area_regions GROUP BY state_alpha) AS r
    ON e.state_alpha = r.state_alpha
)
SELECT year, region_name, count(*) AS n_states, avg(lb) AS mean_milk_per_cow_lb, stddev_samp(lb) AS stddev_milk_per_cow_lb,
       median(lb) AS median_milk_per_cow_lb, mad(lb) AS mad_milk_per_cow_lb
FROM placed GROUP BY year, region_name
