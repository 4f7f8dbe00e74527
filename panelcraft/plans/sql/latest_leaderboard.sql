-- The latest ranked year in rank order.
SELECT state_alpha, state_name, year, productivity_rank, annual_milk_per_cow_lb, mean_milk_per_cow_lb,
       per_cow_zscore, is_productivity_outlier
FROM build_ranking_mart
WHERE year = (SELECT max(year) FROM build_ranking_mart)
ORDER BY productivity_rank, state_alpha
