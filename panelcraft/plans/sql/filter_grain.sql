-- Raw production rows carrying one of the twelve month labels.
SELECT * FROM raw_milk_production
WHERE reference_period_desc IN ('JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC')
