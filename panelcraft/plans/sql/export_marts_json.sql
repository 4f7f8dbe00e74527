-- Rows written per exported mart.
SELECT 'mart_state_production_trends' AS mart, count(*) AS rows_written FROM build_trends_mart
UNION ALL SELECT 'mart_productivity_ranking', count(*) FROM build_ranking_mart
UNION ALL SELECT 'mart_herd_consolidation', count(*) FROM build_consolidation_mart
