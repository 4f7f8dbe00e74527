-- Eligible peers scored, ranked and flagged against their year's benchmark.
SELECT *, abs(per_cow_zscore) >= 2.0 AS is_productivity_outlier
FROM (
    SELECT state_alpha, state_name, state_fips, year, annual_milk_per_cow_lb, annual_production_lb,
           avg_milk_cow_head, n_states, mean_milk_per_cow_lb, stddev_milk_per_cow_lb,
           median_milk_per_cow_lb, mad_milk_per_cow_lb,
           CASE WHEN stddev_milk_per_cow_lb > 0
                THEN (annual_milk_per_cow_lb - mean_milk_per_cow_lb) / stddev_milk_per_cow_lb END AS per_cow_zscore,
           CASE WHEN mad_milk_per_cow_lb > 0
                THEN 0.6745::DOUBLE * (annual_milk_per_cow_lb - median_milk_per_cow_lb) / mad_milk_per_cow_lb
           END AS per_cow_modified_zscore,
           CAST(rank() OVER (PARTITION BY year ORDER BY annual_milk_per_cow_lb DESC) AS BIGINT) AS productivity_rank,
           percent_rank() OVER (PARTITION BY year ORDER BY annual_milk_per_cow_lb ASC) AS per_cow_percentile
    FROM attach_benchmark
) AS s
