-- Non-national, complete state-years with a known annual yield.
SELECT * FROM annual_panel
WHERE is_us_total = false AND is_complete_year AND annual_milk_per_cow_lb IS NOT NULL
