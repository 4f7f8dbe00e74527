-- National herds and herd size by year.
SELECT year, licensed_herds, cows_per_herd FROM build_consolidation_mart
WHERE is_us_total AND licensed_herds IS NOT NULL ORDER BY year
