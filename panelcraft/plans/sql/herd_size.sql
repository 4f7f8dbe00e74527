-- Staged herds with average inventory attached and cows per herd.
SELECT h.state_alpha, h.state_name, h.state_fips, h.year, h.is_us_total, h.is_other_states,
       h.licensed_herds, a.avg_milk_cow_head,
       a.avg_milk_cow_head / nullif(h.licensed_herds, 0) AS cows_per_herd
FROM stage_herds AS h
LEFT JOIN annual_panel AS a ON h.state_alpha = a.state_alpha AND h.year = a.year
