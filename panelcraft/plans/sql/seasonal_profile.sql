-- Mean production per state and calendar month, and 100 x that mean over the state's mean month.
SELECT m.state_alpha, m.month_num, m.n_months, m.total / m.n_months AS avg_production_lb,
       100.0 * (m.total / m.n_months) / nullif(e.entity_mean, 0) AS seasonal_index
FROM (SELECT state_alpha, month_num, count(milk_production_lb) AS n_months, sum(milk_production_lb) AS total
      FROM monthly_production WHERE milk_production_lb IS NOT NULL GROUP BY state_alpha, month_num) AS m
JOIN (SELECT state_alpha, sum(total) / sum(n_months) AS entity_mean
      FROM (SELECT state_alpha, month_num, count(milk_production_lb) AS n_months,
                   sum(milk_production_lb) AS total
            FROM monthly_production WHERE milk_production_lb IS NOT NULL GROUP BY state_alpha, month_num) AS g
      GROUP BY state_alpha) AS e ON m.state_alpha IS NOT DISTINCT FROM e.state_alpha
