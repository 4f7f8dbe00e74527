-- Each eligible peer with its year's benchmark.
SELECT e.state_alpha, e.state_name, e.state_fips, e.year,
       e.annual_milk_per_cow_lb, e.annual_production_lb, e.avg_milk_cow_head,
       b.n_states, b.mean_milk_per_cow_lb, b.stddev_milk_per_cow_lb,
       b.median_milk_per_cow_lb, b.mad_milk_per_cow_lb
FROM eligible_peers AS e
JOIN peer_benchmark AS b ON e.year = b.year
