-- Trailing twelve-row sums, NULL until twelve rows exist.
SELECT state_alpha, state_name, state_fips, month_date, month_num, year, is_us_total,
       milk_production_lb, milk_per_cow_lb, milk_cow_head,
       CASE WHEN n_rows >= 12 THEN sum_production END AS rolling_12m_production_lb,
       CASE WHEN n_rows >= 12 THEN sum_per_cow END AS rolling_12m_milk_per_cow_lb
FROM (
    SELECT *, count(*) OVER w AS n_rows,
              sum(milk_production_lb) OVER w AS sum_production,
              sum(milk_per_cow_lb) OVER w AS sum_per_cow
    FROM align_monthly
    WINDOW w AS (PARTITION BY state_alpha ORDER BY month_date ASC NULLS LAST, state_name ASC NULLS LAST,
        state_fips ASC NULLS LAST, month_num ASC NULLS LAST, year ASC NULLS LAST, is_us_total ASC NULLS LAST,
        milk_production_lb ASC NULLS LAST, milk_per_cow_lb ASC NULLS LAST, milk_cow_head ASC NULLS LAST ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
) AS t
