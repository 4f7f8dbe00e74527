-- State-years with herd size not positive or above 5000.
SELECT state_alpha, year, licensed_herds, avg_milk_cow_head, cows_per_herd FROM build_consolidation_mart
WHERE cows_per_herd IS NOT NULL AND (cows_per_herd <= 0 OR cows_per_herd > 5000)
