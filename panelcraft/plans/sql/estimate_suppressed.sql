-- What a published year leaves open, shared among its open months like the nation's production.
WITH landed AS (
  SELECT l.state_alpha, l.year, l.load_time,
         CASE WHEN l.freq_desc = 'ANNUAL' AND l.reference_period_desc = 'YEAR' THEN 0
              WHEN l.freq_desc = 'MONTHLY' THEN nullif(list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP',
                'OCT', 'NOV', 'DEC'], l.reference_period_desc), 0) END AS month_num,
         CASE WHEN regexp_full_match(trim(replace(l."Value", ',', '')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(trim(replace(l."Value", ',', '')) AS DOUBLE) END AS lb
  FROM union_geo_levels AS l JOIN series_specs AS s
    ON s.spec_id = 101 AND l.source_desc = s.source_desc AND l.sector_desc = s.sector_desc AND l.group_desc = s.group_desc
   AND l.commodity_desc = s.commodity_desc AND l.statisticcat_desc = s.statisticcat_desc AND l.short_desc = s.short_desc
   AND (s.class_desc IS NULL OR l.class_desc = s.class_desc)
  WHERE l.agg_level_desc IN ('STATE', 'NATIONAL')
), figures AS (
  SELECT state_alpha, year, month_num, max(lb) AS lb
  FROM (SELECT * FROM landed WHERE month_num IS NOT NULL
        QUALIFY load_time = max(load_time) OVER (PARTITION BY state_alpha, year, month_num))
  GROUP BY ALL
), years AS (
  SELECT state_alpha, year, max(lb) FILTER (month_num = 0) - sum(lb) FILTER (month_num > 0) AS open_lb
  FROM figures WHERE state_alpha <> 'US'
  GROUP BY ALL
  HAVING max(lb) FILTER (month_num = 0) IS NOT NULL AND count(lb) FILTER (month_num > 0) BETWEEN 1 AND 11
), open AS (
  SELECT y.state_alpha, y.year, m.month_num, f.state_alpha IS NOT NULL AS is_suppressed, y.open_lb, u.lb AS weight
  FROM years AS y CROSS JOIN (SELECT unnest(range(1, 13)) AS month_num) AS m
  LEFT JOIN figures AS f ON f.state_alpha = y.state_alpha AND f.year = y.year AND f.month_num = m.month_num
  LEFT JOIN figures AS u ON u.state_alpha = 'US' AND u.year = y.year AND u.month_num = m.month_num
  WHERE f.lb IS NULL
)
SELECT state_alpha, make_date(year, month_num, 1) AS month_date, is_suppressed, open_lb,
       CASE WHEN open_lb >= 0 AND bool_and(coalesce(weight > 0, false)) OVER w THEN open_lb * weight / sum(weight) OVER w END AS estimate_lb
FROM open
WINDOW w AS (PARTITION BY state_alpha, year)
