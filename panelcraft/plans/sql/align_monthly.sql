-- The monthly panel: each spine row with the three measures left-joined.
SELECT s.state_alpha, s.state_name, s.state_fips, s.month_date, s.month_num, s.year, s.is_us_total,
       p.milk_production_lb, y.milk_per_cow_lb, i.milk_cow_head
FROM key_spine AS s
LEFT JOIN stage_production AS p ON s.state_alpha = p.state_alpha AND s.month_date = p.month_date
LEFT JOIN stage_yield AS y ON s.state_alpha = y.state_alpha AND s.month_date = y.month_date
LEFT JOIN stage_inventory AS i ON s.state_alpha = i.state_alpha AND s.month_date = i.month_date
