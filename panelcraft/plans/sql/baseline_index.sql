-- Herds indexed to each state's first row (= 100).
SELECT state_alpha, state_name, state_fips, year, is_us_total, is_other_states,
       licensed_herds, avg_milk_cow_head, cows_per_herd,
       100.0::DOUBLE * licensed_herds / nullif(first_herds, 0) AS herds_index_2015
FROM (
    SELECT *, first_value(licensed_herds) OVER w AS first_herds
    FROM herd_size
    WINDOW w AS (PARTITION BY state_alpha ORDER BY year ASC NULLS LAST, state_name ASC NULLS LAST,
        state_fips ASC NULLS LAST, is_us_total ASC NULLS LAST, is_other_states ASC NULLS LAST,
        licensed_herds ASC NULLS LAST, avg_milk_cow_head ASC NULLS LAST, cows_per_herd ASC NULLS LAST)
) AS t
