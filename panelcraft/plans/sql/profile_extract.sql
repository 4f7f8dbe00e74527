-- Profile of each raw series table.
SELECT series, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS n_years, count(DISTINCT state_alpha) AS n_states,
       list_sort(list(DISTINCT state_alpha) FILTER (WHERE state_alpha IS NOT NULL)) AS states,
       list_sort(list(DISTINCT reference_period_desc) FILTER (WHERE reference_period_desc IS NOT NULL)) AS periods,
       list_sort(list(DISTINCT short_desc) FILTER (WHERE short_desc IS NOT NULL)) AS labels
FROM (
    SELECT 'milk_production' AS series, * FROM raw_milk_production
    UNION ALL SELECT 'milk_per_cow', * FROM raw_milk_per_cow
    UNION ALL SELECT 'cow_inventory', * FROM raw_cow_inventory
    UNION ALL SELECT 'licensed_herds', * FROM raw_licensed_herds
) AS u
GROUP BY series
