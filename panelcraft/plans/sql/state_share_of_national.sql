-- Each state's monthly production over the month's largest positive national figure,
-- ranked within the month, highest share first, ties sharing a rank.
SELECT state_alpha, state_name, state_fips, year, month_date, milk_production_lb, us_production_lb,
       share_of_national,
       rank() OVER (PARTITION BY month_date ORDER BY share_of_national DESC) AS share_rank
FROM (SELECT p.state_alpha, p.state_name, p.state_fips, p.year, p.month_date, p.milk_production_lb,
             n.us_production_lb, p.milk_production_lb / n.us_production_lb AS share_of_national
      FROM monthly_production AS p
      JOIN (SELECT month_date, max(milk_production_lb) AS us_production_lb FROM monthly_production
            WHERE is_us_total = true AND milk_production_lb IS NOT NULL GROUP BY month_date
            HAVING max(milk_production_lb) > 0) AS n ON p.month_date = n.month_date
      WHERE p.is_us_total = false AND p.milk_production_lb IS NOT NULL) AS s
