-- MAD-based modified z-score of each peer.
SELECT state_alpha, state_name, state_fips, year, annual_milk_per_cow_lb,
       CASE WHEN mad_milk_per_cow_lb > 0
            THEN 0.6745::DOUBLE * (annual_milk_per_cow_lb - median_milk_per_cow_lb) / mad_milk_per_cow_lb
       END AS per_cow_modified_zscore
FROM attach_benchmark
