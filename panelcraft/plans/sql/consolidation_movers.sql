-- Real states of the latest herd year, lowest index first.
SELECT state_alpha, state_name, year, licensed_herds, cows_per_herd, herds_index_2015
FROM latest_period
WHERE is_us_total = false AND is_other_states = false
ORDER BY herds_index_2015 ASC NULLS LAST
