-- One-row national headline from the latest trailing month and herd year.
SELECT t.month_date, t.rolling_12m_production_lb, t.rolling_12m_milk_per_cow_lb, t.production_yoy_pct,
       h.year AS herds_year, h.licensed_herds, h.licensed_herds_yoy_pct
FROM (SELECT * FROM build_trends_mart WHERE is_us_total AND rolling_12m_production_lb IS NOT NULL
      ORDER BY month_date DESC, rolling_12m_production_lb ASC NULLS FIRST,
               rolling_12m_milk_per_cow_lb ASC NULLS FIRST, production_yoy_pct ASC NULLS FIRST
      LIMIT 1) AS t,
     (SELECT * FROM build_consolidation_mart WHERE is_us_total AND licensed_herds IS NOT NULL
      ORDER BY year DESC, licensed_herds ASC NULLS FIRST, licensed_herds_yoy_pct ASC NULLS FIRST
      LIMIT 1) AS h
