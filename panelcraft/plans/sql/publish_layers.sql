-- Published relations by layer with their row counts.
SELECT 'raw' AS layer, 'raw_milk_production' AS relation, false AS is_view, count(*) AS n_rows FROM raw_milk_production
UNION ALL SELECT 'raw', 'raw_milk_per_cow', false, count(*) FROM raw_milk_per_cow
UNION ALL SELECT 'raw', 'raw_cow_inventory', false, count(*) FROM raw_cow_inventory
UNION ALL SELECT 'raw', 'raw_licensed_herds', false, count(*) FROM raw_licensed_herds
UNION ALL SELECT 'staging', 'stage_production', true, count(*) FROM stage_production
UNION ALL SELECT 'staging', 'stage_yield', true, count(*) FROM stage_yield
UNION ALL SELECT 'staging', 'stage_inventory', true, count(*) FROM stage_inventory
UNION ALL SELECT 'staging', 'stage_herds', true, count(*) FROM stage_herds
UNION ALL SELECT 'intermediate', 'align_monthly', false, count(*) FROM align_monthly
UNION ALL SELECT 'intermediate', 'annual_panel', false, count(*) FROM annual_panel
UNION ALL SELECT 'intermediate', 'peer_benchmark', false, count(*) FROM peer_benchmark
UNION ALL SELECT 'intermediate', 'herd_size', false, count(*) FROM herd_size
UNION ALL SELECT 'marts', 'build_trends_mart', false, count(*) FROM build_trends_mart
UNION ALL SELECT 'marts', 'build_ranking_mart', false, count(*) FROM build_ranking_mart
UNION ALL SELECT 'marts', 'build_consolidation_mart', false, count(*) FROM build_consolidation_mart
