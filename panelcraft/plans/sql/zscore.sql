-- Classical z-score of each peer.
SELECT state_alpha, state_name, state_fips, year, annual_milk_per_cow_lb,
       CASE WHEN stddev_milk_per_cow_lb > 0
            THEN (annual_milk_per_cow_lb - mean_milk_per_cow_lb) / stddev_milk_per_cow_lb END AS per_cow_zscore
FROM attach_benchmark
