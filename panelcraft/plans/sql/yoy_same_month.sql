-- Production and yield against the same state's figures exactly one year earlier.
WITH figures AS (
  SELECT state_alpha, month_date, max(milk_production_lb) AS milk_production_lb, max(milk_per_cow_lb) AS milk_per_cow_lb
  FROM (SELECT state_alpha, month_date, milk_production_lb, NULL AS milk_per_cow_lb FROM stage_production
        UNION ALL SELECT state_alpha, month_date, NULL, milk_per_cow_lb FROM stage_yield)
  GROUP BY ALL
)
SELECT n.state_alpha, n.month_date, n.milk_production_lb, n.milk_per_cow_lb,
       n.milk_production_lb - o.milk_production_lb AS production_lb_yoy,
       (n.milk_production_lb - o.milk_production_lb) / nullif(o.milk_production_lb, 0) AS production_yoy_pct,
       n.milk_per_cow_lb - o.milk_per_cow_lb AS per_cow_lb_yoy,
       (n.milk_per_cow_lb - o.milk_per_cow_lb) / nullif(o.milk_per_cow_lb, 0) AS per_cow_yoy_pct
FROM figures AS n LEFT JOIN figures AS o
  ON n.state_alpha = o.state_alpha AND o.month_date = CAST(n.month_date - INTERVAL 1 YEAR AS DATE)
