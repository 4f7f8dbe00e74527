-- Raw inventory rows with month number and first day of the month.
SELECT *, make_date(year, month_num, 1) AS month_date
FROM (SELECT *, CAST(CASE reference_period_desc
        WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4
        WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8
        WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END AS INTEGER) AS month_num FROM raw_cow_inventory) AS r
