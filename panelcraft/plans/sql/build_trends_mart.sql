-- Monthly panel with year-over-year change and trailing sums, in one window pass.
SELECT state_alpha, state_name, state_fips, month_date, month_num, year, is_us_total,
       milk_production_lb, milk_per_cow_lb, milk_cow_head,
       milk_production_lb - prev_production AS production_lb_yoy,
       (milk_production_lb - prev_production) / nullif(prev_production, 0) AS production_yoy_pct,
       milk_per_cow_lb - prev_per_cow AS per_cow_lb_yoy,
       (milk_per_cow_lb - prev_per_cow) / nullif(prev_per_cow, 0) AS per_cow_yoy_pct,
       CASE WHEN n_rows >= 12 THEN sum_production END AS rolling_12m_production_lb,
       CASE WHEN n_rows >= 12 THEN sum_per_cow END AS rolling_12m_milk_per_cow_lb
FROM (
    SELECT *, lag(milk_production_lb, 12) OVER w AS prev_production,
              lag(milk_per_cow_lb, 12) OVER w AS prev_per_cow,
              count(*) OVER w12 AS n_rows,
              sum(milk_production_lb) OVER w12 AS sum_production,
              sum(milk_per_cow_lb) OVER w12 AS sum_per_cow
    FROM align_monthly
    WINDOW w AS (PARTITION BY state_alpha ORDER BY month_date ASC NULLS LAST, state_name ASC NULLS LAST,
        state_fips ASC NULLS LAST, month_num ASC NULLS LAST, year ASC NULLS LAST, is_us_total ASC NULLS LAST,
        milk_production_lb ASC NULLS LAST, milk_per_cow_lb ASC NULLS LAST, milk_cow_head ASC NULLS LAST),
           w12 AS (PARTITION BY state_alpha ORDER BY month_date ASC NULLS LAST, state_name ASC NULLS LAST,
        state_fips ASC NULLS LAST, month_num ASC NULLS LAST, year ASC NULLS LAST, is_us_total ASC NULLS LAST,
        milk_production_lb ASC NULLS LAST, milk_per_cow_lb ASC NULLS LAST, milk_cow_head ASC NULLS LAST ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
) AS t
