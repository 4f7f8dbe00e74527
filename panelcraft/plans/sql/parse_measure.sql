-- Raw production rows with the text measure parsed.
SELECT *, CASE WHEN regexp_full_match(trim(replace(value, ',', '')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        THEN CAST(trim(replace(value, ',', '')) AS DOUBLE) END AS milk_production_lb
FROM raw_milk_production
