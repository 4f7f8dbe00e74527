-- Summed state production against each national row, per month.
SELECT s.month_date, s.states_production_lb, n.us_production_lb,
       s.states_production_lb / nullif(n.us_production_lb, 0) AS coverage_ratio,
       coalesce(s.states_production_lb / nullif(n.us_production_lb, 0) BETWEEN 0.90 AND 1.00, false) AS in_band
FROM (SELECT month_date, sum(milk_production_lb) AS states_production_lb FROM align_monthly
      WHERE is_us_total = false AND milk_production_lb IS NOT NULL GROUP BY month_date) AS s
JOIN (SELECT month_date, milk_production_lb AS us_production_lb FROM align_monthly
      WHERE is_us_total = true AND milk_production_lb IS NOT NULL) AS n ON s.month_date = n.month_date
