-- Trends mart with display labels.
SELECT state_alpha, state_name, month_date,
       CASE WHEN milk_production_lb IS NULL THEN '—'
            WHEN abs(milk_production_lb) >= 1e12 THEN printf('%.1f', milk_production_lb / 1e12) || 'T lb'
            WHEN abs(milk_production_lb) >= 1e9 THEN printf('%.1f', milk_production_lb / 1e9) || 'B lb'
            WHEN abs(milk_production_lb) >= 1e6 THEN printf('%.1f', milk_production_lb / 1e6) || 'M lb'
            ELSE format('{:,}', CAST(floor(milk_production_lb + 0.5) AS BIGINT)) || ' lb' END AS production_label,
       CASE WHEN rolling_12m_production_lb IS NULL THEN '—'
            WHEN abs(rolling_12m_production_lb) >= 1e12 THEN printf('%.1f', rolling_12m_production_lb / 1e12) || 'T lb'
            WHEN abs(rolling_12m_production_lb) >= 1e9 THEN printf('%.1f', rolling_12m_production_lb / 1e9) || 'B lb'
            WHEN abs(rolling_12m_production_lb) >= 1e6 THEN printf('%.1f', rolling_12m_production_lb / 1e6) || 'M lb'
            ELSE format('{:,}', CAST(floor(rolling_12m_production_lb + 0.5) AS BIGINT)) || ' lb' END AS rolling_label,
       CASE WHEN production_yoy_pct IS NULL THEN '—'
            ELSE (CASE WHEN production_yoy_pct * 100 > 0 THEN '+' ELSE '' END)
                 || printf('%.1f', production_yoy_pct * 100) || '%' END AS yoy_label,
       strftime(month_date, '%b %Y') AS month_label
FROM build_trends_mart
