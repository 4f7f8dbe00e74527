-- Yearly benchmark: moments, median and MAD.
SELECT o.year, o.n_states, o.mean_milk_per_cow_lb, o.stddev_milk_per_cow_lb,
       r.median_milk_per_cow_lb, r.mad_milk_per_cow_lb
FROM peer_moments AS o
JOIN peer_median_mad AS r ON o.year = r.year
