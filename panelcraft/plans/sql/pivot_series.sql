-- Monthly production of the chosen states side by side.
SELECT month_date,
       max(CASE WHEN state_alpha = 'KV' THEN milk_production_lb END) AS "KV",
       max(CASE WHEN state_alpha = 'AA00000' THEN milk_production_lb END) AS "AA00000",
       max(CASE WHEN state_alpha = 'AA00001' THEN milk_production_lb END) AS "AA00001",
       max(CASE WHEN state_alpha = 'AA00002' THEN milk_production_lb END) AS "AA00002"
FROM build_trends_mart
WHERE is_us_total = false AND state_alpha IN ('KV', 'AA00000', 'AA00001', 'AA00002')
GROUP BY month_date ORDER BY month_date
