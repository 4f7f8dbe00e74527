-- Peer count, mean and sample standard deviation per year.
SELECT year, count(*) AS n_states,
       avg(annual_milk_per_cow_lb) AS mean_milk_per_cow_lb,
       stddev_samp(annual_milk_per_cow_lb) AS stddev_milk_per_cow_lb
FROM eligible_peers
GROUP BY year
