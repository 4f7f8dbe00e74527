-- State-months with yield outside 1200..2600 lb per cow.
SELECT state_alpha, month_date, milk_per_cow_lb FROM build_trends_mart
WHERE milk_per_cow_lb IS NOT NULL AND (milk_per_cow_lb < 1200 OR milk_per_cow_lb > 2600)
